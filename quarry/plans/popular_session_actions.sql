-- Sessions and distinct users per action and device; an action named twice in a session counts once.
WITH first_docs AS (SELECT * FROM user_sessions_src QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY _id) = 1),
named AS (SELECT DISTINCT session_id, user_id, device, unnest(actions) AS action FROM first_docs)
SELECT action, device, count(*)::BIGINT AS sessions, count(DISTINCT user_id)::BIGINT AS users
FROM named WHERE action IS NOT NULL GROUP BY action, device
