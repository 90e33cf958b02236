-- uses: dated_metrics
WITH calendar AS (
    SELECT departure_airport, arrival_airport,
        unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS report_date
    FROM (
        SELECT departure_airport, arrival_airport, min(departure_date) AS first_day,
            max(departure_date) AS last_day
        FROM dated_metrics
        GROUP BY ALL
    )
)
SELECT c.departure_airport, c.arrival_airport, c.report_date,
    coalesce(sum(m.revenue), 0)::DECIMAL(18, 2) AS revenue,
    coalesce(sum(m.boarded_count), 0)::BIGINT AS passengers,
    sum(m.revenue)::DOUBLE / nullif(sum(m.rpk), 0) AS yield,
    sum(m.rpk) / nullif(sum(m.ask), 0) AS load_factor,
    sum(m.revenue)::DOUBLE / nullif(sum(m.ask), 0) AS rask
FROM calendar c
LEFT JOIN dated_metrics m
    ON m.departure_airport = c.departure_airport AND m.arrival_airport = c.arrival_airport
    AND m.departure_date BETWEEN c.report_date - 27 AND c.report_date
GROUP BY ALL
