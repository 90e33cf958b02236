-- uses: flight_outcomes, ticket_legs
WITH counted AS (
    SELECT o.flight_id, o.departure_date, o.departure_airport, o.arrival_airport, o.flown,
        coalesce(c.capacity, 0) AS capacity, f.distance_km, count(l.ticket_no) AS sold,
        count(*) FILTER (l.boarded) AS boarded,
        coalesce(sum(l.net_amount), 0)::DECIMAL(18, 2) AS revenue, avg(l.amount)::DOUBLE AS avg_fare
    FROM flight_outcomes o
    JOIN first_flights f USING (flight_id)
    LEFT JOIN aircrafts c ON c.aircraft_code = o.aircraft_code
    LEFT JOIN ticket_legs l USING (flight_id)
    GROUP BY ALL
)
SELECT flight_id, departure_date, departure_airport, arrival_airport, flown, capacity, distance_km,
    sold, boarded, if(flown, sold - boarded, NULL) AS no_shows,
    if(capacity > 0, greatest(sold - capacity, 0), NULL) AS oversold, revenue, avg_fare,
    if(capacity > 0, boarded / capacity, NULL) AS load_factor,
    revenue::DOUBLE / nullif(capacity * distance_km, 0) AS rask
FROM counted
