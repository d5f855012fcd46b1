-- Silences between consecutive readings of each room.
WITH dated AS (
  SELECT room_id, CASE WHEN regexp_matches(noted_date, '^\d{1,2}-\d{1,2}-\d{4} \d{1,2}:\d{1,2}$')
                       THEN try_strptime(noted_date, '%d-%m-%Y %H:%M') END AS moment
  FROM iot_readings
), followed AS (
  SELECT room_id, moment, lead(moment) OVER (PARTITION BY room_id ORDER BY moment) AS next FROM dated WHERE room_id IS NOT NULL AND moment IS NOT NULL
), longest AS (
  SELECT room_id, date_diff('minute', moment, next) AS minutes, moment FROM followed WHERE next > moment
  QUALIFY row_number() OVER (PARTITION BY room_id ORDER BY minutes DESC, moment) = 1
), rooms AS (
  SELECT room_id, count(*) AS readings, min(moment) AS first_reading, max(moment) AS last_reading, count(DISTINCT moment::DATE) AS days
  FROM followed GROUP BY room_id
)
SELECT room_id, readings, first_reading, last_reading, last_reading::DATE - first_reading::DATE + 1 - days AS silent_days,
       minutes AS longest_gap_minutes, longest.moment AS gap_start
FROM rooms LEFT JOIN longest USING (room_id)
