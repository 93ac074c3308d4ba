-- Occurrences of each stored status text per field, day and status column.
WITH s AS (
  SELECT field_id, CAST(event_timestamp AS DATE) AS event_date, 'air_temperature_status' AS status_column,
         air_temperature_status AS status FROM trusted_readings
  UNION ALL
  SELECT field_id, CAST(event_timestamp AS DATE), 'soil_moisture_status', soil_moisture_status FROM trusted_readings
  UNION ALL
  SELECT field_id, CAST(event_timestamp AS DATE), 'precipitation_status', precipitation_status FROM trusted_readings
)
SELECT field_id, event_date, status_column, status, count(*) AS instants
FROM s GROUP BY field_id, event_date, status_column, status
