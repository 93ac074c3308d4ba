-- Field, instant and type combinations sent more than once.
SELECT field_id, event_timestamp, measurement_type, count(*) AS copies,
  count(DISTINCT value) AS distinct_values, min(value) AS min_value, max(value) AS max_value
FROM readings
GROUP BY field_id, event_timestamp, measurement_type
HAVING count(*) >= 2
