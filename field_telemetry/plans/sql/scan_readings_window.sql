-- Soil-moisture readings of 2025-06-01.
SELECT * FROM readings
WHERE event_timestamp >= TIMESTAMP '2025-06-01 00:00:00' AND event_timestamp < TIMESTAMP '2025-06-02 00:00:00'
  AND measurement_type = 'soil_moisture'
