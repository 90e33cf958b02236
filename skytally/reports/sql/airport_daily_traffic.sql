-- uses: flight_outcomes
WITH flown AS (
    SELECT *,
        (SELECT count(DISTINCT ticket_no) FROM boarding_passes p WHERE p.flight_id = o.flight_id)
            AS passengers
    FROM flight_outcomes o
    WHERE flown
), movements AS (
    SELECT departure_airport AS airport_code, timezone('UTC', actual_departure) AS moment,
        true AS leaves, passengers
    FROM flown
    UNION ALL
    SELECT arrival_airport, timezone('UTC', actual_arrival), false, passengers
    FROM flown
    WHERE actual_arrival IS NOT NULL
), rated AS (
    SELECT *, count(*) OVER (PARTITION BY airport_code, date_trunc('hour', moment)) AS in_hour
    FROM movements
)
SELECT airport_code, moment::DATE AS traffic_date, count(*) FILTER (leaves) AS departures,
    count(*) FILTER (NOT leaves) AS arrivals,
    sum(if(leaves, passengers, 0))::BIGINT AS passengers_out,
    sum(if(leaves, 0, passengers))::BIGINT AS passengers_in,
    first(hour(moment) ORDER BY in_hour DESC, moment)::INT AS peak_hour
FROM rated
GROUP BY ALL
