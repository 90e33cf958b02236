-- uses: route_months
SELECT departure_month, departure_airport || ' - ' || arrival_airport AS route,
    coalesce(d.city, '') AS dep_city, coalesce(a.city, '') AS arr_city,
    round_even(ask, 0) AS total_ask, boarded_count AS total_passengers, revenue AS total_revenue,
    round_even(round(revenue::DOUBLE / nullif(rpk, 0) * 1e9) / 1e7, 0) / 1e2 AS yield,
    round_even(round(rpk / nullif(ask, 0) * 1e9) / 1e5, 0) / 1e4 AS load_factor,
    round_even(round(revenue::DOUBLE / nullif(ask, 0) * 1e9) / 1e7, 0) / 1e2 AS rask,
    performance
FROM route_months
LEFT JOIN airports d ON d.airport_code = departure_airport
LEFT JOIN airports a ON a.airport_code = arrival_airport
