-- Groups whose count of distinct type texts is not six, with missing known and extra types.
WITH g AS (
  SELECT field_id, event_timestamp, list(DISTINCT measurement_type) AS types
  FROM readings GROUP BY field_id, event_timestamp
), k AS (
  SELECT ['air_temperature', 'air_humidity', 'soil_temperature', 'soil_moisture',
          'precipitation', 'solar_radiation'] AS known
)
SELECT field_id, event_timestamp,
  list_sort(list_filter(known, lambda x: NOT list_contains(types, x))) AS missing_types,
  list_sort(list_filter(types, lambda x: NOT list_contains(known, x))) AS extra_types,
  CAST(len(types) AS BIGINT) AS n_types
FROM g, k
WHERE len(types) <> 6
