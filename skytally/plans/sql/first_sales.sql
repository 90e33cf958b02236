-- The first received row of each flight and ticket.
SELECT * FROM ticket_flights
QUALIFY row_number() OVER (
    PARTITION BY flight_id, ticket_no ORDER BY received_at, flight_no, fare_conditions, amount
) = 1
