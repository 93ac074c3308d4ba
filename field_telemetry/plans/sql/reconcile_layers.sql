-- Raw rows, raw groups and trusted rows, and whether raw is six times the groups.
WITH r AS (SELECT count(*) AS raw_rows, count(DISTINCT (field_id, event_timestamp)) AS groups FROM readings),
     t AS (SELECT count(*) AS trusted_rows FROM trusted_readings)
SELECT raw_rows, groups, trusted_rows, raw_rows = 6 * groups AS six_to_one FROM r, t
