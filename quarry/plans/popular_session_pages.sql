-- Visits, sessions and distinct users per page.
WITH first_docs AS (SELECT * FROM user_sessions_src QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY _id) = 1),
visits AS (SELECT session_id, user_id, unnest(pages_visited) AS page FROM first_docs)
SELECT page, count(*)::BIGINT AS visits, count(DISTINCT session_id)::BIGINT AS sessions, count(DISTINCT user_id)::BIGINT AS users
FROM visits WHERE page IS NOT NULL GROUP BY page
