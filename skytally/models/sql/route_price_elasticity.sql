-- uses: flight_economics
SELECT departure_airport, arrival_airport, count(*) AS flights,
    regr_slope(ln(sold / capacity), ln(avg_fare)) AS elasticity,
    regr_intercept(ln(sold / capacity), ln(avg_fare)) AS intercept
FROM flight_economics
WHERE flown AND capacity > 0 AND sold > 0 AND avg_fare > 0
GROUP BY ALL
HAVING count(*) >= 3 AND max(avg_fare) > 1.001 * min(avg_fare)
