-- Amounts are compared in cents, where the halves and quarters of medians are exact.
-- uses: tickets_wide
WITH fares AS (
    SELECT *, (amount * 100)::BIGINT::DOUBLE AS cents
    FROM tickets_wide
    WHERE amount > 0 AND flight_id IN (SELECT flight_id FROM flights_raw)
), centred AS (
    FROM fares JOIN (
        SELECT departure_airport, arrival_airport, fare_conditions, median(cents) AS centre
        FROM fares GROUP BY ALL HAVING count(*) >= 20
    ) USING (departure_airport, arrival_airport, fare_conditions)
), spreads AS (
    SELECT departure_airport, arrival_airport, fare_conditions,
        median(abs(cents - centre)) AS spread
    FROM centred
    GROUP BY ALL
)
SELECT ticket_no, flight_id, departure_airport, arrival_airport, fare_conditions, amount,
    centre / 100 AS median_amount, spread / 100 AS mad
FROM centred
JOIN spreads USING (departure_airport, arrival_airport, fare_conditions)
WHERE spread > 0 AND abs(cents - centre) > 10 * spread
