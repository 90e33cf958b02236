-- uses: first_flights
SELECT t.ticket_no, t.flight_id, t.flight_no, t.fare_conditions, t.amount,
    coalesce(f.scheduled_departure, to_timestamp(0)) AS scheduled_departure,
    coalesce(f.scheduled_arrival, to_timestamp(0)) AS scheduled_arrival,
    coalesce(f.departure_airport, '') AS departure_airport,
    coalesce(f.arrival_airport, '') AS arrival_airport,
    coalesce(f.aircraft_code, '') AS aircraft_code,
    coalesce(f.departure_date, DATE '1970-01-01') AS departure_date,
    coalesce(f.distance_km, 0) AS distance_km, coalesce(f.ask, 0) AS ask, t.received_at
FROM ticket_flights t
LEFT JOIN first_flights f USING (flight_id)
