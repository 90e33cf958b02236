-- uses: flights_enriched
SELECT departure_date, departure_airport, arrival_airport, aircraft_code, flight_no, ask,
    0::DECIMAL(18, 2) AS revenue, 0::BIGINT AS boarded_count, 0::DOUBLE AS rpk
FROM flights_enriched
