-- Ids on two or more rows, with copies and distinct whole-row versions.
WITH versions AS (
  SELECT id, room_id, noted_date, temp, out_in, count(*) AS n FROM iot_readings GROUP BY ALL
)
SELECT id, sum(n)::BIGINT AS copies, count(*)::BIGINT AS distinct_versions
FROM versions GROUP BY id HAVING sum(n) >= 2
