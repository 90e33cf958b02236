-- uses: ranked_statuses
SELECT flight_id, flight_no, scheduled_departure, status, actual_departure, actual_arrival,
    departure_date, updated_at, received_at
FROM ranked_statuses
QUALIFY version_rank = max(version_rank) OVER (PARTITION BY flight_no, departure_date)
