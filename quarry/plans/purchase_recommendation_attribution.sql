-- Every purchase with the latest recommendation list of its buyer at or before it.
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
), lists AS (
  SELECT user_id, _id, recommended_products, try_cast(replace(last_updated, 'Z', '') AS TIMESTAMP) AS updated FROM user_recommendations_src
), in_force AS (
  SELECT h.event_id, h.user_id, h.product_id, h.amount, h.moment, l._id, l.recommended_products
  FROM happened h LEFT JOIN lists l ON l.user_id = h.user_id AND l.updated <= h.moment
  WHERE h.event_type = 'purchase' AND h.moment IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY h.event_id ORDER BY l.updated DESC NULLS LAST, l._id DESC) = 1
)
SELECT event_id, user_id, product_id, amount, moment AS purchased_at, _id AS list_id,
       nullif(list_position(recommended_products, product_id), 0)::INTEGER AS position
FROM in_force
