-- The twenty most frequent three-page paths within sessions, with sessions and distinct users.
WITH first_docs AS (
  SELECT * FROM user_sessions_src QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY _id) = 1
), starts AS (
  SELECT session_id, user_id, pages_visited AS pv, unnest(generate_series(1, len(pages_visited) - 2)) AS i
  FROM first_docs WHERE len(pages_visited) >= 3
), windows AS (
  SELECT session_id, user_id, list_slice(pv, i, i + 2) AS w FROM starts
), counts AS (
  SELECT array_to_string(w, ' > ') AS path, count(*)::BIGINT AS occurrences,
         count(DISTINCT session_id)::BIGINT AS sessions, count(DISTINCT user_id)::BIGINT AS users
  FROM windows WHERE list_count(w) = 3 GROUP BY 1
)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY occurrences DESC, path) AS INTEGER) AS rank, path, occurrences, sessions, users
  FROM counts
) WHERE rank <= 20
