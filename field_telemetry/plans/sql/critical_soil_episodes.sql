-- Maximal runs of consecutive critical_low soil records per field.
WITH o AS (
  SELECT field_id, event_timestamp, soil_moisture_pct,
    coalesce(soil_moisture_status = 'critical_low', false) AS hit,
    row_number() OVER (PARTITION BY field_id ORDER BY event_timestamp) AS rn
  FROM trusted_readings
), r AS (
  SELECT *, rn - row_number() OVER (PARTITION BY field_id, hit ORDER BY event_timestamp) AS grp
  FROM o
)
SELECT field_id, min(event_timestamp) AS episode_start, max(event_timestamp) AS episode_end,
  count(*) AS instants, CAST(min(soil_moisture_pct) AS DECIMAL(5,2)) AS min_soil_moisture_pct
FROM r WHERE hit
GROUP BY field_id, grp
