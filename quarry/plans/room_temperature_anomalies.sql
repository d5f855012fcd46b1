-- Room-days whose deviation from the day's all-room mean is over three of the room's standard deviations of such deviations.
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
, room_day AS (SELECT room_id, date, avg(temp) AS room_mean FROM cleaned WHERE room_id IS NOT NULL GROUP BY 1, 2)
, day AS (SELECT date, avg(temp) AS day_mean FROM cleaned WHERE room_id IS NOT NULL GROUP BY 1)
, dev AS (SELECT r.room_id, r.date, r.room_mean, d.day_mean, r.room_mean - d.day_mean AS deviation FROM room_day r JOIN day d USING (date))
, spread AS (SELECT room_id, count(*) AS days, stddev_samp(deviation) AS sigma FROM dev GROUP BY 1)
SELECT room_id, date, room_mean::DOUBLE AS room_mean, day_mean::DOUBLE AS day_mean, deviation::DOUBLE AS deviation,
       (deviation / sigma)::DOUBLE AS z_score
FROM dev JOIN spread USING (room_id)
WHERE days >= 3 AND sigma > 0 AND abs(deviation / sigma) > 3
