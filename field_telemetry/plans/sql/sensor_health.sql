-- Silence, stuck values and deviation from neighbours, per field and measurement type.
WITH long AS (
  SELECT field_id, event_timestamp AS t,
    unnest(['air_temperature', 'air_humidity', 'soil_temperature', 'soil_moisture', 'precipitation', 'solar_radiation']) AS kind,
    unnest([air_temperature_c::DECIMAL(10,2), air_humidity_pct::DECIMAL(10,2), soil_temperature_c::DECIMAL(10,2),
            soil_moisture_pct::DECIMAL(10,2), precipitation_mm::DECIMAL(10,2), solar_radiation_wm2::DECIMAL(10,2)]) AS v
  FROM trusted_readings
), known AS (
  SELECT * FROM long WHERE v IS NOT NULL
), runs AS (
  SELECT field_id, kind, v, count(*) AS size FROM (
    SELECT *, row_number() OVER (PARTITION BY field_id, kind ORDER BY t) - row_number() OVER (PARTITION BY field_id, kind, v ORDER BY t) AS run
    FROM known) GROUP BY field_id, kind, v, run
), stuck AS (
  SELECT field_id, kind, max(size) AS longest FROM runs WHERE v <> 0 GROUP BY ALL
), hourly AS (
  SELECT location_name, kind, date_trunc('hour', t - to_minutes(utc_offset_minutes)) AS h, field_id, avg(v::DOUBLE) AS mean
  FROM known JOIN field_locations USING (field_id) WHERE location_name IS NOT NULL GROUP BY ALL
), apart AS (
  SELECT a.field_id, a.kind, a.h, any_value(a.mean) - median(b.mean) AS d
  FROM hourly a JOIN hourly b ON a.location_name = b.location_name AND a.kind = b.kind AND a.h = b.h AND a.field_id <> b.field_id
  GROUP BY a.field_id, a.kind, a.h
), drift AS (
  SELECT field_id, kind, count(*) AS hours, avg(d) AS mean, CASE WHEN count(*) > 1 THEN regr_slope(d, epoch(h) / 86400 - 20000) END AS slope
  FROM apart GROUP BY ALL
)
SELECT field_id, kind AS measurement_type, count(*) AS records, count(*) - count(v) AS missing, max(t) FILTER (v IS NOT NULL) AS last_value_at,
  coalesce(any_value(longest), 0), coalesce(any_value(hours), 0), any_value(mean), any_value(slope)
FROM long LEFT JOIN stuck USING (field_id, kind) LEFT JOIN drift USING (field_id, kind)
GROUP BY field_id, kind
