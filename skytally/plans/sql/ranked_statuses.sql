-- Of any set of status rows, the one with the greatest version_rank wins.
SELECT *, timezone('UTC', scheduled_departure)::DATE AS departure_date,
    row_number() OVER (
        ORDER BY updated_at, received_at, flight_id, flight_no, scheduled_departure, status,
            actual_departure NULLS FIRST, actual_arrival NULLS FIRST
    ) AS version_rank
FROM flight_statuses
