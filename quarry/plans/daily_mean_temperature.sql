-- Cleaned readings per day with the mean rounded half to even on the exact ratio.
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
)
, daily AS (SELECT date, count(*) AS n, sum(temp)::BIGINT AS total FROM cleaned GROUP BY date)
SELECT date, n::BIGINT AS readings, (((100 * total) - (((100 * total) % n) + n) % n) // n + CASE WHEN 2 * ((((100 * total) % n) + n) % n) > n THEN 1 WHEN 2 * ((((100 * total) % n) + n) % n) < n THEN 0 ELSE abs((((100 * total) - (((100 * total) % n) + n) % n) // n) % 2) END) / 100.0 AS avg_temp FROM daily
