-- Rated field records per exact (field_id, event_timestamp) group of raw readings.
WITH g AS (
  SELECT field_id, event_timestamp,
    max(CASE WHEN measurement_type = 'air_temperature' THEN value END) AS air_temperature_c,
    max(CASE WHEN measurement_type = 'air_humidity' THEN value END) AS air_humidity_pct,
    max(CASE WHEN measurement_type = 'soil_temperature' THEN value END) AS soil_temperature_c,
    max(CASE WHEN measurement_type = 'soil_moisture' THEN value END) AS soil_moisture_pct,
    max(CASE WHEN measurement_type = 'precipitation' THEN value END) AS precipitation_mm,
    max(CASE WHEN measurement_type = 'solar_radiation' THEN value END) AS solar_radiation_wm2,
    count(DISTINCT measurement_type) = 6 AS is_record_complete,
    count(*) AS n_rows,
    count(DISTINCT measurement_type) AS n_types
  FROM readings GROUP BY field_id, event_timestamp
)
SELECT field_id, event_timestamp, air_temperature_c, air_humidity_pct, soil_temperature_c,
  soil_moisture_pct, precipitation_mm, solar_radiation_wm2,
  CASE WHEN air_temperature_c < 15 THEN 'critical_low' WHEN air_temperature_c < 20 THEN 'alert_low' WHEN air_temperature_c <= 30 THEN 'ideal' WHEN air_temperature_c <= 35 THEN 'alert_high' WHEN air_temperature_c > 35 THEN 'critical_high' ELSE 'unknown' END AS air_temperature_status,
  CASE WHEN soil_moisture_pct < 40 THEN 'critical_low' WHEN soil_moisture_pct < 60 THEN 'alert_low' WHEN soil_moisture_pct <= 80 THEN 'ideal' WHEN soil_moisture_pct > 80 THEN 'critical_high' ELSE 'unknown' END AS soil_moisture_status,
  CASE WHEN precipitation_mm = 0 THEN 'dry' WHEN precipitation_mm > 0 AND precipitation_mm <= 10 THEN 'light_rain' WHEN precipitation_mm > 10 THEN 'heavy_rain' ELSE 'unknown' END AS precipitation_status,
  'vegetative' AS phenological_phase,
  is_record_complete
FROM g
