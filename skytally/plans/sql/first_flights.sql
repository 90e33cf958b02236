-- The first received row of each flight id.
-- uses: flights_enriched
SELECT * FROM flights_enriched
QUALIFY row_number() OVER (
    PARTITION BY flight_id
    ORDER BY received_at, flight_no, scheduled_departure, scheduled_arrival,
        departure_airport, arrival_airport, aircraft_code
) = 1
