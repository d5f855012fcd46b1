-- Exact linearly interpolated p5 and p95 of indoor temperatures.
WITH indoor AS (
  SELECT * FROM iot_readings
  WHERE lower(regexp_replace(out_in, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) = 'in'
)
SELECT quantile_cont(temp, 0.05)::DOUBLE AS p5, quantile_cont(temp, 0.95)::DOUBLE AS p95,
       count(temp)::BIGINT AS indoor_values
FROM indoor
