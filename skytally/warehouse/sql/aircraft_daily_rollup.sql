-- uses: flight_metrics
SELECT departure_date, aircraft_code, sum(ask) AS ask, sum(revenue)::DECIMAL(18, 2) AS revenue,
    sum(boarded_count)::BIGINT AS boarded_count, sum(rpk) AS rpk
FROM flight_metrics
GROUP BY ALL
