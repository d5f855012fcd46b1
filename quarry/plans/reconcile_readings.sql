-- Reading ids whose rows differ between the cleaned export and the loaded table.
WITH indoor AS (
  SELECT * FROM iot_readings
  WHERE lower(regexp_replace(out_in, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) = 'in'
), bounds AS (
  SELECT quantile_cont(temp, 0.05) AS p5, quantile_cont(temp, 0.95) AS p95 FROM indoor
), trimmed AS (
  SELECT i.* FROM indoor i, bounds b WHERE i.temp BETWEEN b.p5 AND b.p95
), parsed AS (
  SELECT id, room_id,
         CASE WHEN regexp_matches(noted_date, '^\d{1,2}-\d{1,2}-\d{4} \d{1,2}:\d{1,2}$')
              THEN try_strptime(noted_date, '%d-%m-%Y %H:%M') END AS noted_date,
         temp, out_in
  FROM trimmed
), cleaned AS (
  SELECT id, room_id, noted_date, temp, out_in, CAST(noted_date AS DATE) AS date
  FROM parsed WHERE noted_date IS NOT NULL
), versions AS (
  SELECT id, sum(source) AS source_rows, sum(target) AS target_rows FROM (
    SELECT id, room_id, noted_date, temp, out_in, date, 1 AS source, 0 AS target FROM cleaned
    UNION ALL SELECT id, room_id, noted_date, temp, out_in, date, 0, 1 FROM temperature_readings
  ) GROUP BY id, room_id, noted_date, temp, out_in, date
)
SELECT id, CASE WHEN sum(target_rows) = 0 THEN 'missing' WHEN sum(source_rows) = 0 THEN 'unexpected' ELSE 'changed' END AS status,
       sum(source_rows)::BIGINT AS source_rows, sum(target_rows)::BIGINT AS target_rows
FROM versions GROUP BY id HAVING bool_or(source_rows <> target_rows)
