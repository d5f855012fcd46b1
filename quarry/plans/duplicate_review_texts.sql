-- Normalized review texts used by three or more distinct users.
WITH first_docs AS (SELECT * FROM moderation_queue_src QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY _id) = 1),
t AS (
  SELECT lower(regexp_replace(regexp_replace(review_text, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS normalized_text,
         user_id, moderation_status
  FROM first_docs WHERE review_text IS NOT NULL
)
SELECT normalized_text, count(DISTINCT user_id)::BIGINT AS users, count(*)::BIGINT AS reviews,
       count(*) FILTER (WHERE moderation_status = 'rejected')::BIGINT AS rejected
FROM t WHERE length(normalized_text) > 0 GROUP BY 1 HAVING count(DISTINCT user_id) >= 3
