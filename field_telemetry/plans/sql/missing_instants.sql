-- Expected instants with no reading at exactly that time.
SELECT f.field_id, g.event_timestamp
FROM (SELECT DISTINCT field_id FROM readings) f,
     (SELECT unnest(range(TIMESTAMP '2025-05-01 00:00:00', TIMESTAMP '2025-06-30 00:00:00',
                          INTERVAL 5 MINUTE)) AS event_timestamp) g
WHERE NOT EXISTS (SELECT 1 FROM readings r
                  WHERE r.field_id = f.field_id AND r.event_timestamp = g.event_timestamp)
