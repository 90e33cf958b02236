WITH sales AS (
    SELECT flight_id, ticket_no, min(received_at) AS sold_at FROM ticket_flights GROUP BY ALL
), scans AS (
    SELECT flight_id, ticket_no, min(received_at) AS scanned_at FROM boarding_passes GROUP BY ALL
)
SELECT flight_id, ticket_no, sold_at, scanned_at,
    CASE
        WHEN sold_at IS NULL THEN 'no_ticket'
        WHEN scanned_at IS NULL THEN 'not_boarded'
        ELSE 'boarded'
    END AS outcome
FROM sales
FULL JOIN scans USING (flight_id, ticket_no)
