-- One row per message of the first document per ticket.
WITH first_docs AS (SELECT * FROM support_tickets_src QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY _id) = 1),
m AS (SELECT ticket_id, generate_subscripts(messages, 1) AS idx, unnest(messages) AS msg FROM first_docs)
SELECT ticket_id, CAST(idx AS INTEGER) AS message_index, msg.sender AS sender, msg.message AS message,
       try_cast(replace(msg.timestamp, 'Z', '') AS TIMESTAMP) AS sent_at
FROM m
