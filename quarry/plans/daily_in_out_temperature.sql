-- Indoor and outdoor daily means over untrimmed rows with a valid time and temperature.
WITH marked AS (
  SELECT lower(regexp_replace(out_in, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS side, temp,
         CASE WHEN regexp_matches(noted_date, '^\d{1,2}-\d{1,2}-\d{4} \d{1,2}:\d{1,2}$')
              THEN try_strptime(noted_date, '%d-%m-%Y %H:%M') END AS ts
  FROM iot_readings
)
SELECT CAST(ts AS DATE) AS date,
       count(*) FILTER (WHERE side = 'in')::BIGINT AS indoor_readings,
       avg(temp) FILTER (WHERE side = 'in')::DOUBLE AS indoor_avg,
       count(*) FILTER (WHERE side = 'out')::BIGINT AS outdoor_readings,
       avg(temp) FILTER (WHERE side = 'out')::DOUBLE AS outdoor_avg
FROM marked WHERE ts IS NOT NULL AND temp IS NOT NULL AND side IN ('in', 'out')
GROUP BY 1
