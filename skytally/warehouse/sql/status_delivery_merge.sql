-- uses: current_statuses, ranked_statuses
WITH history AS (
    SELECT flight_no, departure_date, bool_or(NOT stored) AS delivered,
        arg_max(stored, version_rank) AS stored_row_stands,
        arg_max(status, version_rank) FILTER (stored) AS previous_status
    FROM (
        SELECT *, received_at < TIMESTAMPTZ '2016-09-15 00:00:00+00' AS stored
        FROM ranked_statuses
    )
    GROUP BY ALL
)
SELECT c.*,
    CASE
        WHEN previous_status IS NULL THEN 'inserted'
        WHEN NOT stored_row_stands THEN 'updated'
        WHEN delivered THEN 'stale'
        ELSE 'untouched'
    END AS action,
    previous_status
FROM current_statuses c
JOIN history USING (flight_no, departure_date)
