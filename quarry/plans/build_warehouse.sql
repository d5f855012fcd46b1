-- Rows of the five replicated tables and the two marts after a warehouse build.
WITH sessions AS (
  SELECT user_id FROM user_sessions_src QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY _id) = 1
), tickets AS (
  SELECT status, issue_type FROM support_tickets_src QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY _id) = 1
)
SELECT 'user_sessions' AS table_name, count(DISTINCT session_id)::BIGINT AS row_count FROM user_sessions_src
UNION ALL SELECT 'event_logs', count(DISTINCT event_id)::BIGINT FROM event_logs_src
UNION ALL SELECT 'support_tickets', count(DISTINCT ticket_id)::BIGINT FROM support_tickets_src
UNION ALL SELECT 'user_recommendations', count(DISTINCT user_id)::BIGINT FROM user_recommendations_src
UNION ALL SELECT 'moderation_queue', count(DISTINCT review_id)::BIGINT FROM moderation_queue_src
UNION ALL SELECT 'dm_user_activity', (SELECT count(*) FROM (SELECT DISTINCT user_id FROM sessions))::BIGINT
UNION ALL SELECT 'dm_support_efficiency', (SELECT count(*) FROM (SELECT DISTINCT status, issue_type FROM tickets))::BIGINT
