-- uses: flights_with_status, flight_metrics
WITH services AS (
    SELECT flight_no, departure_date, departure_airport, arrival_airport, sum(ask) AS ask,
        sum(revenue) AS revenue, sum(boarded_count) AS boarded_count, sum(rpk) AS rpk
    FROM flight_metrics
    GROUP BY ALL
), routes AS (
    SELECT route, dep_city, arr_city, sum(m.ask) AS total_ask,
        sum(m.boarded_count)::BIGINT AS total_passengers,
        sum(m.revenue)::DECIMAL(18, 2) AS total_revenue, sum(m.rpk) AS rpk,
        count(*) AS total_flights, count(*) FILTER (delay <= 15) / count(*) AS otp,
        avg(delay) FILTER (delay > 0) AS avg_delay,
        count(*) FILTER (status = 'Cancelled') AS cancelled_flights
    FROM flights_with_status f
    LEFT JOIN services m USING (flight_no, departure_date, departure_airport, arrival_airport)
    WHERE f.departure_date >= DATE '2016-09-01' AND f.departure_date < DATE '2016-10-01'
    GROUP BY ALL
), ratios AS (
    SELECT *, total_revenue::DOUBLE / nullif(rpk, 0) AS yield,
        rpk / nullif(total_ask, 0) AS load_factor,
        total_revenue::DOUBLE / nullif(total_ask, 0) AS rask,
        coalesce(round(yield, 9), 'inf'::DOUBLE) AS fare,
        coalesce(round(load_factor, 9), if(rpk > 0, 'inf'::DOUBLE, NULL)) AS fill
    FROM routes
    WHERE total_revenue > 0
)
SELECT route, dep_city, arr_city, total_ask, total_passengers, total_revenue, yield, load_factor,
    rask,
    CASE
        WHEN fare >= 11 AND fill >= 0.7 THEN 'Healthy'
        WHEN fare >= 11 AND fill < 0.7 THEN 'Demand Issue'
        WHEN fare < 11 AND fill >= 0.7 THEN 'Pricing Issue'
        ELSE 'Poor'
    END AS performance,
    total_flights, otp, avg_delay, cancelled_flights
FROM ratios
ORDER BY otp, route
