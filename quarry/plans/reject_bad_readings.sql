-- One row per sensor row and failed check: marker, temp or time.
WITH checked AS (
  SELECT *,
    coalesce(lower(regexp_replace(out_in, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('in', 'out'), false) AS marker_ok,
    CASE WHEN regexp_matches(noted_date, '^\d{1,2}-\d{1,2}-\d{4} \d{1,2}:\d{1,2}$')
         THEN try_strptime(noted_date, '%d-%m-%Y %H:%M') END AS ts
  FROM iot_readings
)
SELECT id, room_id, noted_date, temp, out_in, 'marker' AS reason FROM checked WHERE NOT marker_ok
UNION ALL
SELECT id, room_id, noted_date, temp, out_in, 'temp' FROM checked WHERE temp IS NULL
UNION ALL
SELECT id, room_id, noted_date, temp, out_in, 'time' FROM checked WHERE ts IS NULL
