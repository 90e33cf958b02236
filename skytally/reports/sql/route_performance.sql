-- uses: route_dashboard, route_months
SELECT d.* EXCLUDE (departure_month)
FROM route_dashboard d
JOIN route_months m
    ON m.departure_month = d.departure_month
        AND m.departure_airport || ' - ' || m.arrival_airport = route
WHERE d.departure_month = 201609
ORDER BY m.revenue - 7.7 * m.ask, route
