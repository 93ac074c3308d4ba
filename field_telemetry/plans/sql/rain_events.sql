-- Wet records less than six hours apart, with soil moisture a day before and after.
WITH wet AS (
  SELECT *, event_timestamp - lag(event_timestamp) OVER w < INTERVAL 6 HOUR AS goes_on
  FROM trusted_readings WHERE precipitation_mm > 0 WINDOW w AS (PARTITION BY field_id ORDER BY event_timestamp)
), numbered AS (
  SELECT *, count(*) FILTER (goes_on IS NOT TRUE) OVER (PARTITION BY field_id ORDER BY event_timestamp) AS event FROM wet
), events AS (
  SELECT field_id, min(event_timestamp) AS s, max(event_timestamp) AS e, count(*) AS n, sum(precipitation_mm)::DECIMAL(16,2) AS rain,
    max(precipitation_mm) AS peak
  FROM numbered GROUP BY field_id, event
)
SELECT field_id, s AS event_start, e AS event_end, n AS wet_records, rain AS rain_mm, peak AS peak_mm,
  (SELECT arg_max(soil_moisture_pct, event_timestamp) FROM trusted_readings t
   WHERE t.field_id = events.field_id AND soil_moisture_pct IS NOT NULL AND event_timestamp >= s - INTERVAL 24 HOUR AND event_timestamp < s),
  (SELECT max(soil_moisture_pct) FROM trusted_readings t
   WHERE t.field_id = events.field_id AND event_timestamp > e AND event_timestamp <= e + INTERVAL 24 HOUR)
FROM events
