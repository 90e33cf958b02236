-- uses: boardings_wide
SELECT timezone('UTC', received_at)::DATE AS load_date, departure_date, departure_airport,
    arrival_airport, aircraft_code, flight_no, 0::DOUBLE AS ask, 0::DECIMAL(18, 2) AS revenue,
    count(*) AS boarded_count, sum(distance_km) AS rpk
FROM boardings_wide
GROUP BY ALL
