-- One row per visited page of the first document per session, with its 1-based position.
WITH first_docs AS (SELECT * FROM user_sessions_src QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY _id) = 1)
SELECT session_id, CAST(generate_subscripts(pages_visited, 1) AS INTEGER) AS position, unnest(pages_visited) AS page,
       user_id, try_cast(replace(start_time, 'Z', '') AS TIMESTAMP) AS start_time
FROM first_docs
