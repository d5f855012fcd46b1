-- Rows each replicated table holds: the distinct keys of its collection.
SELECT 'user_sessions' AS table_name, count(DISTINCT session_id)::BIGINT AS row_count FROM user_sessions_src
UNION ALL SELECT 'event_logs', count(DISTINCT event_id)::BIGINT FROM event_logs_src
UNION ALL SELECT 'support_tickets', count(DISTINCT ticket_id)::BIGINT FROM support_tickets_src
UNION ALL SELECT 'user_recommendations', count(DISTINCT user_id)::BIGINT FROM user_recommendations_src
UNION ALL SELECT 'moderation_queue', count(DISTINCT review_id)::BIGINT FROM moderation_queue_src
