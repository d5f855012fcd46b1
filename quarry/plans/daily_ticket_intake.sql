-- Tickets opened per day and issue type, and how many are still open.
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
)
SELECT CAST(created_at AS DATE) AS day, issue_type, count(*)::BIGINT AS tickets,
       count(*) FILTER (WHERE status IN ('open', 'in_progress'))::BIGINT AS still_open
FROM tickets GROUP BY 1, 2
