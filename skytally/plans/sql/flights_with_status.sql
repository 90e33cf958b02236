-- Every flight row with the status that the route reports give it.
-- uses: flights_enriched, ranked_statuses
WITH per_service AS (
    SELECT * FROM ranked_statuses
    QUALIFY version_rank = max(version_rank) OVER (PARTITION BY flight_no, departure_date)
), per_flight AS (
    SELECT * FROM per_service QUALIFY version_rank = max(version_rank) OVER (PARTITION BY flight_id)
)
SELECT f.*, f.departure_airport || ' - ' || f.arrival_airport AS route,
    coalesce(d.city, '') AS dep_city, coalesce(a.city, '') AS arr_city, s.status,
    floor(epoch(s.actual_departure) / 60) - floor(epoch(f.scheduled_departure) / 60) AS delay
FROM flights_enriched f
LEFT JOIN per_flight s USING (flight_id)
LEFT JOIN airports d ON d.airport_code = f.departure_airport
LEFT JOIN airports a ON a.airport_code = f.arrival_airport
