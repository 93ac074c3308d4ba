-- Each reading of a rated type with the band of its own value.
SELECT reading_id, field_id, event_timestamp, measurement_type, value,
  CASE measurement_type
    WHEN 'air_temperature' THEN CASE WHEN value < 15 THEN 'critical_low' WHEN value < 20 THEN 'alert_low'
      WHEN value <= 30 THEN 'ideal' WHEN value <= 35 THEN 'alert_high' WHEN value > 35 THEN 'critical_high' ELSE 'unknown' END
    WHEN 'soil_moisture' THEN CASE WHEN value < 40 THEN 'critical_low' WHEN value < 60 THEN 'alert_low'
      WHEN value <= 80 THEN 'ideal' WHEN value > 80 THEN 'critical_high' ELSE 'unknown' END
    ELSE CASE WHEN value = 0 THEN 'dry' WHEN value > 0 AND value <= 10 THEN 'light_rain'
      WHEN value > 10 THEN 'heavy_rain' ELSE 'unknown' END
  END AS status
FROM readings
WHERE measurement_type IN ('air_temperature', 'soil_moisture', 'precipitation')
