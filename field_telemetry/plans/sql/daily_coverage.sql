-- Grid coverage, complete records and all instants per field and period day.
WITH g AS (
  SELECT field_id, event_timestamp, count(DISTINCT measurement_type) = 6 AS complete
  FROM readings GROUP BY field_id, event_timestamp
), grid AS (
  SELECT unnest(range(TIMESTAMP '2025-05-01 00:00:00', TIMESTAMP '2025-06-30 00:00:00',
                      INTERVAL 5 MINUTE)) AS event_timestamp
), fd AS (
  SELECT f.field_id, CAST(d.d AS DATE) AS event_date
  FROM (SELECT DISTINCT field_id FROM readings) f,
       (SELECT unnest(range(DATE '2025-05-01', DATE '2025-06-30', INTERVAL 1 DAY)) AS d) d
), c AS (
  SELECT g.field_id, CAST(g.event_timestamp AS DATE) AS event_date,
    count(*) FILTER (WHERE grid.event_timestamp IS NOT NULL) AS grid_instants,
    count(*) FILTER (WHERE grid.event_timestamp IS NOT NULL AND complete) AS complete_instants,
    count(*) AS all_instants
  FROM g LEFT JOIN grid ON g.event_timestamp = grid.event_timestamp
  GROUP BY 1, 2
)
SELECT fd.field_id, fd.event_date, coalesce(grid_instants, 0) AS grid_instants,
  coalesce(complete_instants, 0) AS complete_instants, coalesce(all_instants, 0) AS all_instants,
  coalesce(grid_instants, 0) / 288.0 AS coverage
FROM fd LEFT JOIN c USING (field_id, event_date)
