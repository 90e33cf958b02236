-- uses: first_sales, first_flights
SELECT p.boarding_no, p.seat_no, p.ticket_no, p.flight_id, p.flight_no,
    coalesce(t.fare_conditions, '') AS fare_conditions,
    coalesce(t.amount, 0)::DECIMAL(10, 2) AS amount,
    coalesce(f.scheduled_departure, to_timestamp(0)) AS scheduled_departure,
    coalesce(f.scheduled_arrival, to_timestamp(0)) AS scheduled_arrival,
    coalesce(f.departure_airport, '') AS departure_airport,
    coalesce(f.arrival_airport, '') AS arrival_airport,
    coalesce(f.aircraft_code, '') AS aircraft_code,
    coalesce(f.departure_date, DATE '1970-01-01') AS departure_date,
    coalesce(f.distance_km, 0) AS distance_km, coalesce(f.ask, 0) AS ask, p.received_at
FROM boarding_passes p
LEFT JOIN first_sales t ON t.flight_id = p.flight_id AND t.ticket_no = p.ticket_no
LEFT JOIN first_flights f ON f.flight_id = t.flight_id
