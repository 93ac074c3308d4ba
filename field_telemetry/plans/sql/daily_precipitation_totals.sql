-- Rain per field and day over non-negative precipitation values.
SELECT field_id, CAST(event_timestamp AS DATE) AS event_date,
  CAST(coalesce(sum(precipitation_mm) FILTER (WHERE precipitation_mm >= 0), 0) AS DECIMAL(16,2)) AS total_mm,
  count(*) FILTER (WHERE precipitation_mm >= 0) AS rated_instants,
  count(*) FILTER (WHERE precipitation_mm > 0) AS rainy_instants
FROM trusted_readings
GROUP BY field_id, CAST(event_timestamp AS DATE)
