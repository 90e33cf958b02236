-- uses: flight_outcomes
WITH decided AS (
    SELECT *, cancelled OR departure_delay > 15 AS disrupted,
        row_number() OVER (PARTITION BY flight_no ORDER BY scheduled_departure, flight_id) AS place
    FROM flight_outcomes
    WHERE flown OR cancelled
), islands AS (
    SELECT *, place - row_number() OVER (PARTITION BY flight_no ORDER BY place) AS island
    FROM decided
    WHERE disrupted
)
SELECT flight_no, arg_min(flight_id, place) AS first_flight_id, min(departure_date) AS first_day,
    max(departure_date) AS last_day, count(*) AS flights,
    count(*) FILTER (cancelled) AS cancelled_flights
FROM islands
GROUP BY flight_no, island
HAVING count(*) >= 3
