-- Trusted rows with readings loaded after the row was processed.
SELECT t.trusted_id, t.field_id, t.event_timestamp, t.processing_timestamp,
  count(*) AS late_readings, max(r.ingestion_timestamp) AS last_ingested
FROM trusted_readings t JOIN readings r USING (field_id, event_timestamp)
WHERE r.ingestion_timestamp IS NOT NULL
  AND (t.processing_timestamp IS NULL OR r.ingestion_timestamp > t.processing_timestamp)
GROUP BY t.trusted_id, t.field_id, t.event_timestamp, t.processing_timestamp
