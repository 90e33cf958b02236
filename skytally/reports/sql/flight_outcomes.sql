-- uses: first_flights, ranked_statuses
SELECT f.flight_id, f.flight_no, f.scheduled_departure, f.scheduled_arrival, f.departure_airport,
    f.arrival_airport, f.aircraft_code, f.departure_date, status, actual_departure, actual_arrival,
    (floor(epoch(actual_departure) / 60) - floor(epoch(f.scheduled_departure) / 60))::BIGINT
        AS departure_delay,
    (floor(epoch(actual_arrival) / 60) - floor(epoch(f.scheduled_arrival) / 60))::BIGINT
        AS arrival_delay,
    coalesce(status = 'Cancelled', false) AS cancelled,
    actual_departure IS NOT NULL AND NOT cancelled AS flown
FROM first_flights f
LEFT JOIN (
    FROM ranked_statuses QUALIFY version_rank = max(version_rank) OVER (PARTITION BY flight_id)
) s USING (flight_id)
