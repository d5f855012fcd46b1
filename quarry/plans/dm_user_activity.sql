-- User activity mart: sums in exact cents, means rounded half away from zero, modal device (ties to the smallest).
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
), s AS (
  SELECT *, CAST(round(session_duration_minutes * 100) AS BIGINT) AS cents FROM sessions
), devices AS (
  SELECT user_id, device, row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, device) AS rk
  FROM s WHERE device IS NOT NULL GROUP BY user_id, device
)
SELECT s.user_id, count(*)::BIGINT AS total_sessions,
       CAST(CAST(sum(cents) AS DECIMAL(38,0)) / 100 AS DECIMAL(18,2)) AS total_session_duration_min,
       CASE WHEN count(cents) > 0 THEN CAST(CAST(sign(sum(cents)) * (abs(sum(cents)) // count(cents) + CASE WHEN 2 * (abs(sum(cents)) % count(cents)) >= count(cents) THEN 1 ELSE 0 END) AS DECIMAL(38,0)) / 100 AS DECIMAL(18,2)) END
         AS avg_session_duration_min,
       sum(pages_visited_count)::BIGINT AS total_pages_visited,
       min(start_time) AS first_session, max(start_time) AS last_session,
       any_value(d.device) AS most_common_device
FROM s LEFT JOIN devices d ON d.user_id IS NOT DISTINCT FROM s.user_id AND d.rk = 1
GROUP BY s.user_id
