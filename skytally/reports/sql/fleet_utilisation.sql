-- uses: flight_outcomes
WITH spans AS (
    SELECT flight_id, aircraft_code, timezone('UTC', actual_departure) AS off,
        timezone('UTC', actual_arrival) AS back
    FROM flight_outcomes
    WHERE flown AND actual_arrival > actual_departure
), pieces AS (
    SELECT flight_id, aircraft_code, midnight::DATE AS flying_date, greatest(off, midnight) AS up,
        least(back, midnight + INTERVAL 1 DAY) AS down
    FROM (
        SELECT *, unnest(range(off::DATE::TIMESTAMP, back, INTERVAL 1 DAY)) AS midnight FROM spans
    )
), at_take_off AS (
    SELECT p.*, count(*) AS airborne
    FROM pieces p
    JOIN pieces q ON q.aircraft_code = p.aircraft_code AND q.flying_date = p.flying_date
        AND q.up <= p.up AND p.up < q.down
    GROUP BY ALL
)
SELECT aircraft_code, flying_date, count(*) AS flights, sum(epoch(down - up)) / 3600 AS hours,
    max(airborne) AS peak_airborne
FROM at_take_off
GROUP BY ALL
