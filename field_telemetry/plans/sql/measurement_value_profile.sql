-- Volume, missing values, range and mean of the values per type text.
SELECT measurement_type, count(*) AS rows, count(*) FILTER (WHERE value IS NULL) AS null_values,
  min(value) AS min_value, max(value) AS max_value,
  CAST(sum(value) AS DOUBLE) / count(value) AS mean_value,
  count(DISTINCT field_id) AS fields
FROM readings
GROUP BY measurement_type
