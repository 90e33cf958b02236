-- uses: flights_enriched
WITH lengths AS (
    SELECT DISTINCT departure_airport, arrival_airport, distance_km FROM flights_enriched
), checks AS (
    SELECT f.flight_id,
        f.aircraft_code IS NULL AS no_aircraft,
        f.aircraft_code IS NOT NULL AND c.aircraft_code IS NULL AS unknown_aircraft,
        d.airport_code IS NULL OR a.airport_code IS NULL AS unknown_airport,
        f.departure_airport = f.arrival_airport AS same_airport,
        f.scheduled_arrival <= f.scheduled_departure AS bad_times,
        NOT unknown_airport AND distance_km > c.range_km AS beyond_range,
        EXISTS (
            FROM flights_raw o
            WHERE o.flight_id = f.flight_id AND (
                o.flight_no <> f.flight_no OR o.aircraft_code IS DISTINCT FROM f.aircraft_code
                OR o.scheduled_departure <> f.scheduled_departure
                OR o.scheduled_arrival <> f.scheduled_arrival
                OR o.departure_airport <> f.departure_airport
                OR o.arrival_airport <> f.arrival_airport
            )
        ) AS conflicting_id,
        count(DISTINCT f.flight_id) OVER (
            PARTITION BY f.flight_no, timezone('UTC', f.scheduled_departure)::DATE
        ) > 1 AS shared_number
    FROM flights_raw f
    JOIN lengths USING (departure_airport, arrival_airport)
    LEFT JOIN aircrafts c ON c.aircraft_code = f.aircraft_code
    LEFT JOIN airports d ON d.airport_code = f.departure_airport
    LEFT JOIN airports a ON a.airport_code = f.arrival_airport
)
SELECT flight_id, rule, count(*) AS row_count
FROM checks UNPIVOT (broken FOR rule IN (COLUMNS(* EXCLUDE (flight_id))))
WHERE broken
GROUP BY ALL
