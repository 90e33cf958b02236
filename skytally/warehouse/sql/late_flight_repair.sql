-- uses: tickets_wide, first_flights
WITH early AS (
    SELECT t.* FROM tickets_wide t JOIN first_flights f USING (flight_id)
    WHERE t.received_at < f.received_at
)
SELECT departure_date, departure_airport, arrival_airport, aircraft_code, flight_no,
    sum(sign)::BIGINT AS rows_change, sum(sign * amount)::DECIMAL(18, 2) AS revenue_change
FROM (
    SELECT departure_date, departure_airport, arrival_airport, aircraft_code, flight_no, amount,
        1 AS sign
    FROM early
    UNION ALL SELECT DATE '1970-01-01', '', '', '', flight_no, amount, -1 FROM early
)
GROUP BY ALL
