SELECT flight_id, seat, count(*) AS tickets, min(ticket_no) AS first_ticket,
    max(ticket_no) AS last_ticket
FROM (
    SELECT *, upper(trim(seat_no, ' ')) AS seat
    FROM boarding_passes
    QUALIFY row_number() OVER (
        PARTITION BY flight_id, ticket_no ORDER BY received_at DESC, boarding_no DESC, seat_no DESC
    ) = 1
)
WHERE seat <> ''
GROUP BY ALL
HAVING count(*) > 1
