-- Reviews per flag and status; reviews without flags count under 'none'.
WITH first_docs AS (SELECT * FROM moderation_queue_src QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY _id) = 1),
f AS (
  SELECT review_id, moderation_status,
         CASE WHEN len(list_distinct(flags)) > 0 THEN list_distinct(flags) ELSE ['none'] END AS fl
  FROM first_docs
)
SELECT flag, moderation_status, count(*)::BIGINT AS reviews
FROM (SELECT unnest(fl) AS flag, moderation_status FROM f) GROUP BY 1, 2
