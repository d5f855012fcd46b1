-- Event documents that break the event schema, once per failed check.
WITH d AS (SELECT * FROM event_logs_src QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY _id) = 1)
SELECT event_id, _id, event_type, 'type' AS reason FROM d
  WHERE event_type IS NULL OR event_type NOT IN ('click', 'scroll', 'purchase', 'search', 'page_view', 'form_submit', 'error')
UNION ALL
SELECT event_id, _id, event_type, 'page' FROM d WHERE details IS NULL OR details.page IS NULL
UNION ALL
SELECT event_id, _id, event_type, 'time' FROM d WHERE try_cast(replace(timestamp, 'Z', '') AS TIMESTAMP) IS NULL
UNION ALL
SELECT event_id, _id, event_type, 'payload' FROM d
  WHERE (event_type = 'click' AND details.element IS NULL)
     OR (event_type = 'purchase' AND (details.product_id IS NULL OR details.amount IS NULL))
     OR (event_type = 'search' AND details.query IS NULL)
     OR (event_type = 'error' AND details.code IS NULL)
