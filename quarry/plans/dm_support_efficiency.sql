-- Support efficiency mart per status and issue type, in exact cents, means rounded half away from zero.
WITH first_docs AS (
  SELECT * FROM support_tickets_src
  QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY _id) = 1
), timed AS (
  SELECT *,
         try_cast(replace(created_at, 'Z', '') AS TIMESTAMP) AS created_ts,
         try_cast(replace(updated_at, 'Z', '') AS TIMESTAMP) AS updated_ts,
         date_diff('microsecond', created_ts, updated_ts) AS micros,
         ((micros % 36000000) + 36000000) % 36000000 AS rem,   -- 36000000 us = 0.01 hour
         (micros - rem) // 36000000 AS quot
  FROM first_docs
), tickets AS (
  SELECT ticket_id, user_id, status, issue_type, CAST(len(messages) AS INTEGER) AS message_count,
         created_ts AS created_at, updated_ts AS updated_at,
         ((quot + CASE WHEN 2 * rem > 36000000 THEN 1 WHEN 2 * rem < 36000000 THEN 0 ELSE abs(quot % 2) END) / 100.0)::DOUBLE
           AS resolution_time_hours
  FROM timed
), t AS (
  SELECT *, CAST(round(resolution_time_hours * 100) AS BIGINT) AS cents FROM tickets
)
SELECT status, issue_type, count(*)::BIGINT AS ticket_count,
       CASE WHEN count(cents) > 0 THEN CAST(CAST(sign(sum(cents)) * (abs(sum(cents)) // count(cents) + CASE WHEN 2 * (abs(sum(cents)) % count(cents)) >= count(cents) THEN 1 ELSE 0 END) AS DECIMAL(38,0)) / 100 AS DECIMAL(18,2)) END
         AS avg_resolution_time_hours,
       CAST(CAST(min(cents) AS DECIMAL(38,0)) / 100 AS DECIMAL(18,2)) AS min_resolution_time_hours,
       CAST(CAST(max(cents) AS DECIMAL(38,0)) / 100 AS DECIMAL(18,2)) AS max_resolution_time_hours,
       count(*) FILTER (WHERE status = 'open')::BIGINT AS open_tickets_count
FROM t GROUP BY status, issue_type
