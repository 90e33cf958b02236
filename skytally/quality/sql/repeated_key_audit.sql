WITH feeds AS (
    SELECT 'flights_raw' AS table_name, dense_rank() OVER (ORDER BY flight_id) AS key_no,
        dense_rank() OVER (ORDER BY flight_id, flight_no, scheduled_departure, scheduled_arrival,
            departure_airport, arrival_airport, aircraft_code) AS content_no,
        received_at
    FROM flights_raw
    UNION ALL
    SELECT 'flight_statuses',
        dense_rank() OVER (ORDER BY flight_no, timezone('UTC', scheduled_departure)::DATE,
        updated_at),
        dense_rank() OVER (ORDER BY flight_id, flight_no, scheduled_departure, status,
            actual_departure, actual_arrival, updated_at),
        received_at
    FROM flight_statuses
    UNION ALL
    SELECT 'ticket_flights', dense_rank() OVER (ORDER BY flight_id, ticket_no),
        dense_rank() OVER (ORDER BY flight_id, ticket_no, flight_no, fare_conditions, amount),
        received_at
    FROM ticket_flights
    UNION ALL
    SELECT 'boarding_passes', dense_rank() OVER (ORDER BY flight_id, ticket_no),
        dense_rank() OVER (ORDER BY flight_id, ticket_no, flight_no, boarding_no, seat_no),
        received_at
    FROM boarding_passes
), per_key AS (
    SELECT table_name, key_no, count(*) AS copies, count(DISTINCT content_no) AS contents,
        count(DISTINCT (content_no, received_at)) AS distinct_rows
    FROM feeds
    GROUP BY ALL
)
SELECT table_name, coalesce(sum(copies), 0)::BIGINT AS row_count, count(key_no) AS key_count,
    coalesce(sum(copies - distinct_rows), 0)::BIGINT AS exact_repeats,
    coalesce(sum(distinct_rows - contents), 0)::BIGINT AS resent,
    count(*) FILTER (contents > 1) AS conflicting_keys, coalesce(max(copies), 0) AS max_rows_per_key
FROM (VALUES ('flights_raw'), ('flight_statuses'), ('ticket_flights'), ('boarding_passes'))
    AS names(table_name)
LEFT JOIN per_key USING (table_name)
GROUP BY ALL
