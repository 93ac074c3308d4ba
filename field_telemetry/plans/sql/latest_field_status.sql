-- Each field's most recent trusted record.
SELECT field_id, event_timestamp, air_temperature_status, soil_moisture_status,
  precipitation_status, is_record_complete
FROM trusted_readings
QUALIFY row_number() OVER (PARTITION BY field_id ORDER BY event_timestamp DESC) = 1
