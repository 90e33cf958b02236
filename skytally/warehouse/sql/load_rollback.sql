-- The mart over the remaining tickets, compared with the one over all.
-- uses: flight_metrics, tickets_wide, boardings_wide
WITH remaining AS (
    FROM tickets_wide
    WHERE received_at < TIMESTAMPTZ '2016-09-01 00:00:00+00'
        OR received_at >= TIMESTAMPTZ '2016-09-08 00:00:00+00'
), shares AS (
    SELECT departure_date, departure_airport, arrival_airport, aircraft_code, flight_no,
        amount, 0 AS passes, 0 AS km, 0 AS old_amount, 0 AS old_passes
    FROM remaining
    UNION ALL
    SELECT departure_date, departure_airport, arrival_airport, aircraft_code, flight_no,
        0, 1, distance_km, 0, 0
    FROM boardings_wide SEMI JOIN remaining USING (flight_id, ticket_no)
    UNION ALL
    SELECT DATE '1970-01-01', '', '', '', flight_no, 0, 1, 0, 0, 0
    FROM boardings_wide ANTI JOIN remaining USING (flight_id, ticket_no)
    UNION ALL
    SELECT departure_date, departure_airport, arrival_airport, aircraft_code, flight_no,
        0, 0, 0, revenue, boarded_count
    FROM flight_metrics
)
SELECT departure_date, departure_airport, arrival_airport, aircraft_code, flight_no,
    sum(amount)::DECIMAL(18, 2) AS revenue, sum(passes)::BIGINT AS boarded_count, sum(km) AS rpk,
    sum(amount - old_amount)::DECIMAL(18, 2) AS revenue_change,
    sum(passes - old_passes)::BIGINT AS boarded_change
FROM shares
GROUP BY ALL
HAVING revenue_change <> 0 OR boarded_change <> 0
