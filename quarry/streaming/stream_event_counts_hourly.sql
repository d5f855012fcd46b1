-- Distinct events per UTC hour and type, counting the first document per event id.
WITH events AS (
  SELECT try_cast(replace(timestamp, 'Z', '') AS TIMESTAMP) AS ts, event_type
  FROM event_logs_src
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY _id) = 1
)
SELECT date_trunc('hour', ts) AS window_start, event_type, count(*)::BIGINT AS events
FROM events WHERE ts IS NOT NULL GROUP BY 1, 2
