-- Trusted rows stored with critically dry soil.
SELECT trusted_id, field_id, event_timestamp, soil_moisture_pct FROM trusted_readings
WHERE soil_moisture_status = 'critical_low'
