-- Minutes from ticket creation to the first support reply.
WITH first_docs AS (SELECT * FROM support_tickets_src QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY _id) = 1),
replies AS (
  SELECT ticket_id, min(try_cast(replace(msg.timestamp, 'Z', '') AS TIMESTAMP)) AS first_response_at
  FROM (SELECT ticket_id, unnest(messages) AS msg FROM first_docs) WHERE msg.sender = 'support' GROUP BY ticket_id
)
SELECT f.ticket_id, f.status, f.issue_type, r.first_response_at,
       (date_diff('microsecond', try_cast(replace(f.created_at, 'Z', '') AS TIMESTAMP), r.first_response_at) / 60000000.0)::DOUBLE
         AS first_response_minutes
FROM first_docs f LEFT JOIN replies r USING (ticket_id)
