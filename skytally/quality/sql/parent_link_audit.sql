-- uses: first_flights, first_sales
WITH links AS (
    SELECT 'status_flight' AS link, c.received_at, p.received_at AS parent_at
    FROM flight_statuses c LEFT JOIN first_flights p USING (flight_id)
    UNION ALL
    SELECT 'ticket_flight', c.received_at, p.received_at
    FROM ticket_flights c LEFT JOIN first_flights p USING (flight_id)
    UNION ALL
    SELECT 'pass_ticket', c.received_at, p.received_at
    FROM boarding_passes c LEFT JOIN first_sales p USING (flight_id, ticket_no)
)
SELECT link, timezone('UTC', received_at)::DATE AS load_date, count(*) AS child_rows,
    count(*) FILTER (parent_at IS NULL) AS missing,
    count(*) FILTER (received_at < parent_at) AS early,
    max((epoch_us(parent_at) - epoch_us(received_at)) // 1000000) FILTER (received_at < parent_at)
        AS max_wait_seconds
FROM links
GROUP BY ALL
