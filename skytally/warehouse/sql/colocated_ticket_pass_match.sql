WITH scans AS (
    SELECT *, count(*) OVER (PARTITION BY flight_id, ticket_no) AS passes
    FROM boarding_passes
    QUALIFY row_number() OVER (
        PARTITION BY flight_id, ticket_no ORDER BY received_at DESC, boarding_no DESC, seat_no DESC
    ) = 1
)
SELECT t.ticket_no, t.flight_id, t.flight_no, t.fare_conditions, t.amount,
    coalesce(s.passes, 0) AS passes, s.boarding_no, s.seat_no
FROM ticket_flights t
LEFT JOIN scans s USING (flight_id, ticket_no)
