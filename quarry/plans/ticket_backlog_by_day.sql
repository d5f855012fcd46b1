-- Unfinished tickets standing at the end of each day, by issue type; every type has every day.
WITH tickets AS (
  SELECT issue_type, status IN ('open', 'in_progress') AS unfinished,
         CAST(try_cast(replace(created_at, 'Z', '') AS TIMESTAMP) AS DATE) AS opened,
         CAST(try_cast(replace(updated_at, 'Z', '') AS TIMESTAMP) AS DATE) AS updated
  FROM (SELECT * FROM support_tickets_src QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY _id) = 1)
  WHERE status IN ('open', 'in_progress', 'resolved', 'closed')
), counted AS (
  SELECT * FROM tickets WHERE opened IS NOT NULL AND (unfinished OR updated IS NOT NULL)
), days AS (
  SELECT CAST(unnest(generate_series(min(opened), greatest(max(opened), max(updated)), INTERVAL 1 DAY)) AS DATE) AS day
  FROM counted
), types AS (
  SELECT DISTINCT issue_type FROM counted
)
SELECT day, types.issue_type,
       (SELECT count(*) FROM counted c
        WHERE c.issue_type IS NOT DISTINCT FROM types.issue_type AND c.opened <= day AND (c.unfinished OR c.updated > day))::BIGINT AS backlog
FROM days, types
