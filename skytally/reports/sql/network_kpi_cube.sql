-- uses: dated_metrics
SELECT grouping(m.departure_month, m.departure_airport, m.aircraft_code)::INT AS level,
    coalesce(m.departure_month, 0) AS departure_month,
    coalesce(m.departure_airport, 'ALL') AS departure_airport,
    coalesce(m.aircraft_code, 'ALL') AS aircraft_code,
    sum(m.ask) AS ask, sum(m.revenue)::DECIMAL(18, 2) AS revenue,
    sum(m.boarded_count)::BIGINT AS boarded_count, sum(m.rpk) AS rpk,
    sum(m.revenue)::DOUBLE / nullif(sum(m.rpk), 0) AS yield,
    sum(m.rpk) / nullif(sum(m.ask), 0) AS load_factor,
    sum(m.revenue)::DOUBLE / nullif(sum(m.ask), 0) AS rask
FROM dated_metrics m
GROUP BY CUBE (m.departure_month, m.departure_airport, m.aircraft_code)
HAVING count(*) > 0
