-- Every version of every code. Of any set of them, the greatest version_rank wins.
WITH versions AS (
    SELECT 'aircraft' AS dictionary, aircraft_code AS code, model AS name, range_km, capacity,
        changed_at
    FROM (FROM aircrafts UNION ALL BY NAME FROM aircraft_changes)
    UNION ALL BY NAME
    SELECT 'airport' AS dictionary, airport_code AS code, airport_name AS name, city, longitude,
        latitude, timezone, changed_at
    FROM (FROM airports UNION ALL BY NAME FROM airport_changes)
)
SELECT *, row_number() OVER (
    ORDER BY changed_at NULLS FIRST, name, range_km, capacity, city, longitude, latitude, timezone
) AS version_rank
FROM versions
