SELECT count(*) AS row_count, count(DISTINCT flight_id) AS flight_ids,
    count(*) FILTER (aircraft_code IS NULL) AS without_aircraft,
    count(DISTINCT departure_airport) FILTER (aircraft_code IS NOT NULL) AS departure_airports
FROM flights_raw
