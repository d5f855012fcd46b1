-- Per creation day and issue type: tickets, first support replies later than 60 minutes, tickets with no support reply, worst delay.
WITH first_docs AS (
  SELECT * FROM support_tickets_src QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY _id) = 1
), replies AS (
  SELECT ticket_id, min(try_cast(replace(msg.timestamp, 'Z', '') AS TIMESTAMP)) AS first_response_at
  FROM (SELECT ticket_id, unnest(messages) AS msg FROM first_docs) WHERE msg.sender = 'support' GROUP BY ticket_id
), t AS (
  SELECT f.ticket_id, f.issue_type, CAST(try_cast(replace(f.created_at, 'Z', '') AS TIMESTAMP) AS DATE) AS day,
         r.first_response_at,
         date_diff('microsecond', try_cast(replace(f.created_at, 'Z', '') AS TIMESTAMP), r.first_response_at) / 60000000.0 AS minutes
  FROM first_docs f LEFT JOIN replies r USING (ticket_id)
)
SELECT day, issue_type, count(*)::BIGINT AS tickets,
       count(*) FILTER (WHERE minutes > 60)::BIGINT AS late_replies,
       count(*) FILTER (WHERE first_response_at IS NULL)::BIGINT AS no_reply,
       max(minutes)::DOUBLE AS worst_delay_minutes
FROM t GROUP BY 1, 2
