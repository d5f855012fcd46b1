-- The twenty most frequent normalized search terms; ties go to the smaller term.
WITH events AS (
  SELECT event_id, try_cast(replace(timestamp, 'Z', '') AS TIMESTAMP) AS timestamp, event_type,
         details.page AS page, details.element AS element, details.product_id AS product_id,
         details.amount::DOUBLE AS amount, details.query AS query, details.code::INTEGER AS error_code
  FROM event_logs_src
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY _id) = 1
),
terms AS (
  SELECT lower(regexp_replace(query, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS term
  FROM events WHERE event_type = 'search' AND query IS NOT NULL
), counts AS (SELECT term, count(*)::BIGINT AS searches FROM terms WHERE length(term) > 0 GROUP BY term)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY searches DESC, term) AS INTEGER) AS rank, term, searches FROM counts
) WHERE rank <= 20
