-- Hours from submission to the first decision, per submission day.
WITH first_decisions AS (
  SELECT review_id, min(try_cast(replace(decided_at, 'Z', '') AS TIMESTAMP)) AS decided_at FROM moderation_decisions_src GROUP BY review_id
), reviews AS (
  SELECT review_id, try_cast(replace(submitted_at, 'Z', '') AS TIMESTAMP) AS submitted_at
  FROM moderation_queue_src QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY _id) = 1
), waits AS (
  SELECT submitted_at::DATE AS day, date_diff('microsecond', submitted_at, decided_at) / 3600000000.0 AS hours
  FROM reviews LEFT JOIN first_decisions USING (review_id) WHERE submitted_at IS NOT NULL
)
SELECT day, count(*) AS reviews, count(hours) AS decided, count(*) - count(hours) AS waiting, quantile_cont(hours, 0.5)::DOUBLE AS median_hours,
       quantile_cont(hours, 0.95)::DOUBLE AS p95_hours, max(hours)::DOUBLE AS max_hours
FROM waits GROUP BY day
