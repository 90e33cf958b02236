-- uses: first_flights
WITH lags AS (
    SELECT feed, (year(departure_date) * 100 + month(departure_date))::INT AS departure_month,
        count(*) AS row_count,
        list_sort(list((timezone('UTC', r.received_at)::DATE - departure_date)::INT)) AS days
    FROM (
        SELECT 'flight_statuses' AS feed, flight_id, received_at FROM flight_statuses
        UNION ALL SELECT 'ticket_flights', flight_id, received_at FROM ticket_flights
        UNION ALL SELECT 'boarding_passes', flight_id, received_at FROM boarding_passes
    ) r
    JOIN first_flights USING (flight_id)
    GROUP BY ALL
)
SELECT feed, departure_month, row_count, days[(row_count * 50 + 99) // 100] AS p50_days,
    days[(row_count * 99 + 99) // 100] AS p99_days, days[row_count] AS p100_days
FROM lags
