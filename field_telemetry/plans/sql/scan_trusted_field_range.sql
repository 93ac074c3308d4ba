-- One station's trusted rows for the week from 2025-05-10.
SELECT * FROM trusted_readings
WHERE field_id = 'EXP-STATION-01'
  AND event_timestamp >= TIMESTAMP '2025-05-10 00:00:00' AND event_timestamp < TIMESTAMP '2025-05-17 00:00:00'
