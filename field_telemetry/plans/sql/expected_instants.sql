-- Every field's expected five-minute instants over the 60-day period.
SELECT f.field_id, g.event_timestamp
FROM (SELECT DISTINCT field_id FROM readings) f,
     (SELECT unnest(range(TIMESTAMP '2025-05-01 00:00:00', TIMESTAMP '2025-06-30 00:00:00',
                          INTERVAL 5 MINUTE)) AS event_timestamp) g
