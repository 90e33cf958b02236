-- uses: flight_outcomes
WITH RECURSIVE late AS (
    FROM flight_outcomes WHERE flown AND departure_delay > 15
), caused AS (
    SELECT b.flight_id, b.departure_delay,
        first(a.flight_id ORDER BY a.actual_arrival DESC, a.flight_id) AS cause_flight_id
    FROM late b
    LEFT JOIN late a
        ON a.aircraft_code = b.aircraft_code AND a.aircraft_code <> ''
        AND a.arrival_airport = b.departure_airport
        AND a.scheduled_departure < b.scheduled_departure
        AND b.scheduled_departure >= a.scheduled_arrival
        AND b.scheduled_departure <= a.scheduled_arrival + INTERVAL 120 MINUTE
        AND a.actual_arrival <= b.actual_departure
    GROUP BY ALL
), chains AS (
    SELECT *, flight_id AS root_flight_id, 0 AS depth FROM caused WHERE cause_flight_id IS NULL
    UNION ALL
    SELECT c.*, p.root_flight_id, p.depth + 1
    FROM caused c
    JOIN chains p ON p.flight_id = c.cause_flight_id
)
SELECT * FROM chains
