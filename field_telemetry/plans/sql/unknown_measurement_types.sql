-- Type texts outside the six known ones, with their volume.
SELECT measurement_type, count(*) AS rows, count(DISTINCT field_id) AS fields
FROM readings
WHERE measurement_type NOT IN ('air_temperature', 'air_humidity', 'soil_temperature',
                               'soil_moisture', 'precipitation', 'solar_radiation')
GROUP BY measurement_type
