-- Kilometres between each pair of positions that a route's airports have in any version.
WITH positions AS (
    SELECT airport_code, longitude, latitude FROM airports
    UNION SELECT airport_code, longitude, latitude FROM airport_changes
    UNION SELECT departure_airport, 0::FLOAT, 0::FLOAT FROM flights_raw
    UNION SELECT arrival_airport, 0::FLOAT, 0::FLOAT FROM flights_raw
), pairs AS (
    SELECT DISTINCT d.longitude AS lon1, d.latitude AS lat1, a.longitude AS lon2, a.latitude AS lat2
    FROM (SELECT DISTINCT departure_airport, arrival_airport FROM flights_raw)
    JOIN positions d ON d.airport_code = departure_airport
    JOIN positions a ON a.airport_code = arrival_airport
), terms AS (
    SELECT *,
        1 / 298.257223563::DOUBLE AS f,
        atan((1 - f) * tan(radians(lat1::DOUBLE))) AS b1,
        atan((1 - f) * tan(radians(lat2::DOUBLE))) AS b2,
        radians(lon2::DOUBLE) - radians(lon1::DOUBLE) AS dlon
    FROM pairs
), angles AS (
    SELECT *, (b1 + b2) / 2 AS p, (b2 - b1) / 2 AS q,
        least(greatest(sin(q) ^ 2 + cos(b1) * cos(b2) * sin(dlon / 2) ^ 2, 0), 1) AS h,
        2 * asin(sqrt(h)) AS sigma
    FROM terms
)
SELECT lon1, lat1, lon2, lat2,
    6378.137 * (sigma - f / 2 * (
        if(h = 1, 0, (sigma - sin(sigma)) * sin(p) ^ 2 * cos(q) ^ 2 / (1 - h))
        + if(h = 0, 0, (sigma + sin(sigma)) * cos(p) ^ 2 * sin(q) ^ 2 / h)
    )) AS distance_km
FROM angles
