-- Stored status labels that differ from the label the stored value earns.
WITH e AS (
  SELECT trusted_id, field_id, event_timestamp,
    air_temperature_status, CASE WHEN air_temperature_c < 15 THEN 'critical_low' WHEN air_temperature_c < 20 THEN 'alert_low' WHEN air_temperature_c <= 30 THEN 'ideal' WHEN air_temperature_c <= 35 THEN 'alert_high' WHEN air_temperature_c > 35 THEN 'critical_high' ELSE 'unknown' END AS exp_air,
    soil_moisture_status, CASE WHEN soil_moisture_pct < 40 THEN 'critical_low' WHEN soil_moisture_pct < 60 THEN 'alert_low' WHEN soil_moisture_pct <= 80 THEN 'ideal' WHEN soil_moisture_pct > 80 THEN 'critical_high' ELSE 'unknown' END AS exp_soil,
    precipitation_status, CASE WHEN precipitation_mm = 0 THEN 'dry' WHEN precipitation_mm > 0 AND precipitation_mm <= 10 THEN 'light_rain' WHEN precipitation_mm > 10 THEN 'heavy_rain' ELSE 'unknown' END AS exp_rain
  FROM trusted_readings
), s AS (
  SELECT trusted_id, field_id, event_timestamp, 'air_temperature_status' AS status_column,
         air_temperature_status AS stored_status, exp_air AS expected_status FROM e
  UNION ALL
  SELECT trusted_id, field_id, event_timestamp, 'soil_moisture_status', soil_moisture_status, exp_soil FROM e
  UNION ALL
  SELECT trusted_id, field_id, event_timestamp, 'precipitation_status', precipitation_status, exp_rain FROM e
)
SELECT * FROM s WHERE stored_status IS DISTINCT FROM expected_status
