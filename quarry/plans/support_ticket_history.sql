-- Ticket documents whose state differs from the one before, as numbered versions.
WITH compared AS (
  SELECT ticket_id, user_id, status, issue_type, _id, lag(_id) OVER w IS NULL
         OR (user_id, status, issue_type) IS DISTINCT FROM (lag(user_id) OVER w, lag(status) OVER w, lag(issue_type) OVER w) AS starts
  FROM support_tickets_src WINDOW w AS (PARTITION BY ticket_id ORDER BY _id)
)
SELECT ticket_id, row_number() OVER w::INTEGER AS version, user_id, status, issue_type, _id AS first_id,
       lead(_id) OVER w AS next_id, lead(_id) OVER w IS NULL AS is_current
FROM compared WHERE starts WINDOW w AS (PARTITION BY ticket_id ORDER BY _id)
