-- One row per user across sessions, tickets, reviews and recommendations.
WITH s AS (SELECT * FROM user_sessions_src QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY _id) = 1),
t AS (SELECT * FROM support_tickets_src QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY _id) = 1),
m AS (SELECT * FROM moderation_queue_src QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY _id) = 1),
r AS (SELECT * FROM user_recommendations_src QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY _id) = 1),
users AS (SELECT user_id FROM s UNION SELECT user_id FROM t UNION SELECT user_id FROM m UNION SELECT user_id FROM r)
SELECT u.user_id,
  (SELECT count(*) FROM s WHERE s.user_id = u.user_id)::BIGINT AS sessions,
  (SELECT count(*) FROM t WHERE t.user_id = u.user_id)::BIGINT AS tickets,
  (SELECT count(*) FROM t WHERE t.user_id = u.user_id AND t.status IN ('open', 'in_progress'))::BIGINT AS open_tickets,
  (SELECT count(*) FROM m WHERE m.user_id = u.user_id)::BIGINT AS reviews,
  (SELECT count(*) FROM m WHERE m.user_id = u.user_id AND m.moderation_status = 'rejected')::BIGINT AS rejected_reviews,
  (SELECT CAST(len(r.recommended_products) AS INTEGER) FROM r WHERE r.user_id = u.user_id) AS recommended_count,
  (SELECT max(try_cast(replace(s.start_time, 'Z', '') AS TIMESTAMP)) FROM s WHERE s.user_id = u.user_id) AS last_seen
FROM users u WHERE u.user_id IS NOT NULL
