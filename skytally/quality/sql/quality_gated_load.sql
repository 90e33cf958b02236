WITH flights AS (
    SELECT flight_id, received_at, CASE
        WHEN row_number() OVER (
            PARTITION BY flight_id
            ORDER BY received_at, flight_no, scheduled_departure, scheduled_arrival,
                departure_airport, arrival_airport, aircraft_code NULLS FIRST
        ) > 1 THEN 'repeat'
        WHEN aircraft_code IS NULL
            OR aircraft_code NOT IN (SELECT aircraft_code FROM aircrafts)
            OR departure_airport NOT IN (SELECT airport_code FROM airports)
            OR arrival_airport NOT IN (SELECT airport_code FROM airports)
            OR departure_airport = arrival_airport
            OR scheduled_arrival <= scheduled_departure THEN 'invalid'
        ELSE 'accepted'
    END AS verdict
    FROM flights_raw
), tickets AS (
    SELECT flight_id, ticket_no, amount, received_at, CASE
        WHEN row_number() OVER (
            PARTITION BY ticket_no, flight_id, flight_no, fare_conditions, amount
            ORDER BY received_at
        ) > 1 THEN 'repeat'
        WHEN flight_id IN (SELECT flight_id FROM flights WHERE verdict = 'accepted') THEN 'accepted'
        ELSE 'no_parent'
    END AS verdict
    FROM ticket_flights
), passes AS (
    SELECT received_at, CASE
        WHEN row_number() OVER (PARTITION BY flight_id, ticket_no ORDER BY received_at) > 1
            THEN 'repeat'
        WHEN EXISTS (
            FROM tickets t
            WHERE t.verdict = 'accepted' AND t.flight_id = p.flight_id AND t.ticket_no = p.ticket_no
        ) THEN 'accepted'
        ELSE 'no_parent'
    END AS verdict
    FROM boarding_passes p
)
SELECT feed, timezone('UTC', received_at)::DATE AS load_date, verdict, count(*) AS row_count,
    sum(amount)::DECIMAL(18, 2) AS revenue
FROM (
    SELECT 'flights_raw' AS feed, * FROM flights
    UNION ALL BY NAME SELECT 'ticket_flights' AS feed, * FROM tickets
    UNION ALL BY NAME SELECT 'boarding_passes' AS feed, * FROM passes
)
GROUP BY ALL
