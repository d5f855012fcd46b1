-- Users per week of their first session and week since then.
WITH weeks AS (
  SELECT DISTINCT user_id, date_trunc('week', start)::DATE AS week FROM (
    SELECT user_id, try_cast(replace(start_time, 'Z', '') AS TIMESTAMP) AS start
    FROM user_sessions_src QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY _id) = 1
  ) WHERE user_id IS NOT NULL AND start IS NOT NULL
), members AS (
  SELECT user_id, week, min(week) OVER (PARTITION BY user_id) AS cohort_week FROM weeks
), grid AS (
  SELECT cohort_week, unnest(range(0, (SELECT max(week) FROM weeks) - cohort_week + 1, 7)) // 7 AS week_number
  FROM (SELECT DISTINCT cohort_week FROM members)
), counted AS (
  SELECT g.cohort_week, g.week_number, (SELECT count(DISTINCT user_id) FROM members m WHERE m.cohort_week = g.cohort_week) AS cohort_users,
         (SELECT count(*) FROM members m WHERE m.cohort_week = g.cohort_week AND m.week = g.cohort_week + 7 * g.week_number::INTEGER) AS active_users
  FROM grid g
)
SELECT cohort_week, week_number::INTEGER AS week_number, cohort_users, active_users, active_users / cohort_users AS retention FROM counted
