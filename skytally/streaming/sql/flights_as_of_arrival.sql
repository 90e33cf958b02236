-- uses: flights_enriched, dictionary_versions, lambert_distances
WITH in_force AS (
    SELECT f.*,
        (SELECT max(version_rank) FROM dictionary_versions WHERE dictionary = 'airport'
            AND code = f.departure_airport
            AND coalesce(changed_at <= f.received_at, true)) AS start_rank,
        (SELECT max(version_rank) FROM dictionary_versions WHERE dictionary = 'airport'
            AND code = f.arrival_airport
            AND coalesce(changed_at <= f.received_at, true)) AS end_rank,
        (SELECT max(version_rank) FROM dictionary_versions WHERE dictionary = 'aircraft'
            AND code = f.aircraft_code
            AND coalesce(changed_at <= f.received_at, true)) AS model_rank
    FROM flights_enriched f
)
SELECT flight_id, flight_no, scheduled_departure, scheduled_arrival, departure_airport,
    arrival_airport, aircraft_code, departure_date, g.distance_km,
    coalesce(c.capacity, 0) * g.distance_km AS ask, received_at
FROM in_force
LEFT JOIN dictionary_versions d ON d.version_rank = start_rank
LEFT JOIN dictionary_versions a ON a.version_rank = end_rank
LEFT JOIN dictionary_versions c ON c.version_rank = model_rank
JOIN lambert_distances g
    ON g.lon1 = coalesce(d.longitude, 0) AND g.lat1 = coalesce(d.latitude, 0)
    AND g.lon2 = coalesce(a.longitude, 0) AND g.lat2 = coalesce(a.latitude, 0)
