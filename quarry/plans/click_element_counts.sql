-- Clicks per page and element.
WITH events AS (
  SELECT event_id, try_cast(replace(timestamp, 'Z', '') AS TIMESTAMP) AS timestamp, event_type,
         details.page AS page, details.element AS element, details.product_id AS product_id,
         details.amount::DOUBLE AS amount, details.query AS query, details.code::INTEGER AS error_code
  FROM event_logs_src
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY _id) = 1
)
SELECT page, element, count(*)::BIGINT AS clicks FROM events WHERE event_type = 'click' GROUP BY 1, 2
