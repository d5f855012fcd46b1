-- Indoor readings with a valid time and temperature, per room and hour: count, min, max, mean.
WITH r AS (
  SELECT room_id, temp,
         CASE WHEN regexp_matches(noted_date, '^\d{1,2}-\d{1,2}-\d{4} \d{1,2}:\d{1,2}$')
              THEN try_strptime(noted_date, '%d-%m-%Y %H:%M') END AS ts
  FROM iot_readings
  WHERE lower(regexp_replace(out_in, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) = 'in' AND temp IS NOT NULL
)
SELECT room_id, date_trunc('hour', ts) AS hour_start, count(*)::BIGINT AS readings, min(temp) AS min_temp,
       max(temp) AS max_temp, avg(temp)::DOUBLE AS avg_temp
FROM r WHERE ts IS NOT NULL GROUP BY 1, 2
