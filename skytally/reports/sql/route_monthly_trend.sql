-- uses: route_months
SELECT m.departure_airport, m.arrival_airport, m.departure_month, m.revenue,
    m.revenue::DOUBLE / nullif(m.rpk, 0) AS yield, m.rpk / nullif(m.ask, 0) AS load_factor,
    m.performance, p.performance AS previous_performance,
    m.revenue::DOUBLE / p.revenue::DOUBLE - 1 AS revenue_growth
FROM route_months m
LEFT JOIN route_months p
    ON p.departure_airport = m.departure_airport AND p.arrival_airport = m.arrival_airport
    AND p.departure_month = m.departure_month - if(m.departure_month % 100 = 1, 89, 1)
