-- Raw rows loaded on 2025-06-20.
SELECT * FROM readings
WHERE ingestion_timestamp >= TIMESTAMP '2025-06-20 00:00:00' AND ingestion_timestamp < TIMESTAMP '2025-06-21 00:00:00'
