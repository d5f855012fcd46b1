-- Per user: sessions, events and purchases in them, buying sessions and revenue.
WITH links AS (
  SELECT event_id, session_id FROM event_sessions_src QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY link_id) = 1
), sessions AS (
  SELECT session_id, user_id FROM user_sessions_src QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY _id) = 1
), logged AS (
  SELECT event_id, event_type, details.product_id AS product_id, details.amount::DOUBLE AS amount,
         try_cast(replace(timestamp, 'Z', '') AS TIMESTAMP) AS moment
  FROM event_logs_src QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY _id) = 1
), happened AS (
  SELECT l.*, s.session_id, s.user_id
  FROM logged l JOIN links USING (event_id) JOIN sessions s USING (session_id) WHERE s.user_id IS NOT NULL
), per_session AS (
  SELECT session_id, count(*) AS events, count(*) FILTER (event_type = 'purchase') AS purchases,
         sum(amount::DECIMAL(18,2)) FILTER (event_type = 'purchase') AS revenue
  FROM happened GROUP BY session_id
)
SELECT user_id, count(*) AS sessions, coalesce(sum(events), 0)::BIGINT AS events, coalesce(sum(purchases), 0)::BIGINT AS purchases,
       count(*) FILTER (purchases > 0) AS buying_sessions, count(*) FILTER (purchases > 0) / count(*) AS conversion_rate,
       coalesce(sum(revenue), 0)::DECIMAL(18,2) AS revenue
FROM sessions LEFT JOIN per_session USING (session_id) WHERE user_id IS NOT NULL GROUP BY user_id
