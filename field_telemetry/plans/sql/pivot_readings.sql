-- Wide records per exact group with the row and distinct-type counts.
SELECT field_id, event_timestamp, air_temperature_c, air_humidity_pct, soil_temperature_c,
  soil_moisture_pct, precipitation_mm, solar_radiation_wm2, is_record_complete,
  CAST(n_rows AS BIGINT) AS n_rows, CAST(n_types AS BIGINT) AS n_types
FROM (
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
