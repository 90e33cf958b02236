-- uses: boardings_wide, first_sales, first_flights
WITH early AS (
    SELECT p.*
    FROM boardings_wide p
    JOIN first_sales t USING (flight_id, ticket_no)
    JOIN first_flights f USING (flight_id)
    WHERE p.received_at < greatest(t.received_at, f.received_at)
)
SELECT departure_date, departure_airport, arrival_airport, aircraft_code, flight_no,
    sum(sign)::BIGINT AS rows_change, sum(distance_km) AS rpk_change
FROM (
    SELECT departure_date, departure_airport, arrival_airport, aircraft_code, flight_no,
        distance_km, 1 AS sign
    FROM early
    UNION ALL SELECT DATE '1970-01-01', '', '', '', flight_no, 0, -1 FROM early
)
GROUP BY ALL
