-- Six measurement rows per trusted record, NULL values kept.
SELECT field_id, event_timestamp, 'air_temperature' AS measurement_type, CAST(air_temperature_c AS DECIMAL(10,2)) AS value, '°C' AS unit FROM trusted_readings
UNION ALL SELECT field_id, event_timestamp, 'air_humidity', CAST(air_humidity_pct AS DECIMAL(10,2)), '%' FROM trusted_readings
UNION ALL SELECT field_id, event_timestamp, 'soil_temperature', CAST(soil_temperature_c AS DECIMAL(10,2)), '°C' FROM trusted_readings
UNION ALL SELECT field_id, event_timestamp, 'soil_moisture', CAST(soil_moisture_pct AS DECIMAL(10,2)), '%' FROM trusted_readings
UNION ALL SELECT field_id, event_timestamp, 'precipitation', CAST(precipitation_mm AS DECIMAL(10,2)), 'mm' FROM trusted_readings
UNION ALL SELECT field_id, event_timestamp, 'solar_radiation', CAST(solar_radiation_wm2 AS DECIMAL(10,2)), 'W/m²' FROM trusted_readings
