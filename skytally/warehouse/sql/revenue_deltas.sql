-- uses: tickets_wide
SELECT timezone('UTC', received_at)::DATE AS load_date, departure_date, departure_airport,
    arrival_airport, aircraft_code, flight_no, 0::DOUBLE AS ask,
    sum(amount)::DECIMAL(18, 2) AS revenue, 0::BIGINT AS boarded_count, 0::DOUBLE AS rpk
FROM tickets_wide
GROUP BY ALL
