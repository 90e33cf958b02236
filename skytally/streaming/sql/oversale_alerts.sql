-- uses: first_sales, first_flights
SELECT flight_id, capacity, count(*) AS sold,
    list(t.received_at ORDER BY t.received_at)[capacity + 1] AS oversold_at
FROM first_sales t
JOIN first_flights USING (flight_id)
JOIN aircrafts USING (aircraft_code)
WHERE capacity > 0
GROUP BY flight_id, capacity
HAVING count(*) > capacity
