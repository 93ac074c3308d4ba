-- Hourly means per field and metric, gaps of at most six hours filled on a straight line.
WITH long AS (
  SELECT field_id, date_trunc('hour', event_timestamp) AS h,
    unnest(['air_temperature_c', 'air_humidity_pct', 'soil_temperature_c', 'soil_moisture_pct', 'solar_radiation_wm2']) AS metric,
    unnest([air_temperature_c::DOUBLE, air_humidity_pct::DOUBLE, soil_temperature_c::DOUBLE, soil_moisture_pct::DOUBLE,
            solar_radiation_wm2::DOUBLE]) AS v
  FROM trusted_readings
), means AS (
  SELECT field_id, h, metric, avg(v) AS v FROM long WHERE v IS NOT NULL GROUP BY ALL
), grid AS (
  SELECT field_id, unnest(generate_series(min(h), max(h), INTERVAL 1 HOUR)) AS h FROM long GROUP BY field_id
), cells AS (
  SELECT field_id, h, metric FROM grid, (SELECT DISTINCT metric FROM long)
), near AS (
  SELECT c.*, b.h AS bh, b.v AS bv, a.h AS ah, a.v AS av
  FROM cells c
  ASOF LEFT JOIN means b ON c.field_id = b.field_id AND c.metric = b.metric AND c.h >= b.h
  ASOF LEFT JOIN means a ON c.field_id = a.field_id AND c.metric = a.metric AND c.h <= a.h
), drawn AS (
  SELECT field_id, h, metric, bh < ah AND date_diff('hour', bh, ah) <= 6 AS filled,
    CASE WHEN bh = ah THEN bv
         WHEN date_diff('hour', bh, ah) <= 6 THEN bv + (av - bv) * date_diff('hour', bh, h) / date_diff('hour', bh, ah) END AS v
  FROM near
), counted AS (
  SELECT field_id, date_trunc('hour', event_timestamp) AS h, count(*) AS records,
    sum(precipitation_mm) FILTER (precipitation_mm >= 0)::DECIMAL(16,2) AS rain_mm
  FROM trusted_readings GROUP BY ALL
)
SELECT d.field_id, d.h AS hour_start, coalesce(any_value(records), 0) AS records,
  any_value(v) FILTER (metric = 'air_temperature_c'), any_value(v) FILTER (metric = 'air_humidity_pct'),
  any_value(v) FILTER (metric = 'soil_temperature_c'), any_value(v) FILTER (metric = 'soil_moisture_pct'),
  any_value(v) FILTER (metric = 'solar_radiation_wm2'), any_value(rain_mm) AS rain_mm,
  coalesce(list_sort(list(metric) FILTER (filled)), []) AS filled
FROM drawn d LEFT JOIN counted c ON d.field_id = c.field_id AND d.h = c.h
GROUP BY d.field_id, d.h
