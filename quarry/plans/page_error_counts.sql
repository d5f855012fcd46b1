-- Errors per page and code, and their share of all events on that page.
WITH events AS (
  SELECT event_id, try_cast(replace(timestamp, 'Z', '') AS TIMESTAMP) AS timestamp, event_type,
         details.page AS page, details.element AS element, details.product_id AS product_id,
         details.amount::DOUBLE AS amount, details.query AS query, details.code::INTEGER AS error_code
  FROM event_logs_src
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY _id) = 1
),
totals AS (SELECT page, count(*) AS page_events FROM events GROUP BY page)
SELECT e.page, e.error_code, count(*)::BIGINT AS errors, (count(*) / any_value(t.page_events))::DOUBLE AS share_of_page_events,
       max(e.timestamp) AS last_error
FROM events e JOIN totals t ON e.page IS NOT DISTINCT FROM t.page
WHERE e.event_type = 'error' GROUP BY e.page, e.error_code
