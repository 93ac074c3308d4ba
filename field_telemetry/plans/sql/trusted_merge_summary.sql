-- Keys the trusted upsert would insert, update and leave untouched.
WITH g AS (SELECT DISTINCT field_id, event_timestamp FROM readings),
j AS (
  SELECT g.field_id IS NOT NULL AS in_batch, t.field_id IS NOT NULL AS in_target
  FROM g FULL OUTER JOIN trusted_readings t USING (field_id, event_timestamp)
)
SELECT 'inserted' AS action, count(*) FILTER (WHERE in_batch AND NOT in_target) AS rows FROM j
UNION ALL SELECT 'updated', count(*) FILTER (WHERE in_batch AND in_target) FROM j
UNION ALL SELECT 'untouched', count(*) FILTER (WHERE in_target AND NOT in_batch) FROM j
