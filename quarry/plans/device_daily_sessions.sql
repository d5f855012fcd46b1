-- Sessions, distinct users and mean duration per day and device.
WITH first_docs AS (
  SELECT * FROM user_sessions_src
  QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY _id) = 1
), timed AS (
  SELECT *,
         try_cast(replace(start_time, 'Z', '') AS TIMESTAMP) AS start_ts,
         try_cast(replace(end_time, 'Z', '') AS TIMESTAMP) AS end_ts,
         date_diff('microsecond', start_ts, end_ts) AS micros,
         ((micros % 600000) + 600000) % 600000 AS rem,   -- 600000 us = 0.01 minute
         (micros - rem) // 600000 AS quot
  FROM first_docs
), sessions AS (
  SELECT session_id, user_id, start_ts AS start_time, end_ts AS end_time,
         ((quot + CASE WHEN 2 * rem > 600000 THEN 1 WHEN 2 * rem < 600000 THEN 0 ELSE abs(quot % 2) END) / 100.0)::DOUBLE
           AS session_duration_minutes,
         CAST(len(pages_visited) AS INTEGER) AS pages_visited_count,
         coalesce(array_to_string(pages_visited, ', '), '') AS pages_visited_list,
         device,
         coalesce(array_to_string(actions, ', '), '') AS actions_list
  FROM timed
)
SELECT CAST(start_time AS DATE) AS day, device, count(*)::BIGINT AS sessions, count(DISTINCT user_id)::BIGINT AS users,
       avg(session_duration_minutes)::DOUBLE AS avg_duration_minutes
FROM sessions GROUP BY 1, 2
