-- uses: route_months
SELECT departure_month, departure_airport,
    row_number() OVER (
        PARTITION BY departure_month, departure_airport
        ORDER BY round(revenue - 7.7 * ask, 2), arrival_airport
    )::INT AS place,
    arrival_airport, revenue - 7.7 * ask AS revenue_gap, revenue - 11 * rpk AS price_effect,
    11 * rpk - 7.7 * ask AS demand_effect
FROM route_months
WHERE round(revenue - 7.7 * ask, 2) < 0
QUALIFY place <= 3
