-- uses: lambert_distances
SELECT f.flight_id, f.flight_no, f.scheduled_departure, f.scheduled_arrival, f.departure_airport,
    f.arrival_airport, coalesce(f.aircraft_code, '') AS aircraft_code,
    timezone('UTC', f.scheduled_departure)::DATE AS departure_date, g.distance_km,
    coalesce(c.capacity, 0) * g.distance_km AS ask, f.received_at
FROM flights_raw f
LEFT JOIN airports d ON d.airport_code = f.departure_airport
LEFT JOIN airports a ON a.airport_code = f.arrival_airport
LEFT JOIN aircrafts c ON c.aircraft_code = coalesce(f.aircraft_code, '')
JOIN lambert_distances g
    ON g.lon1 = coalesce(d.longitude, 0) AND g.lat1 = coalesce(d.latitude, 0)
    AND g.lon2 = coalesce(a.longitude, 0) AND g.lat2 = coalesce(a.latitude, 0)
