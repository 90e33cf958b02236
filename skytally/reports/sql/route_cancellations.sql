-- uses: flights_with_status
SELECT route, dep_city, arr_city, count(*) AS total_flights,
    count(*) FILTER (delay <= 15) / count(*) AS otp, avg(delay) FILTER (delay > 0) AS avg_delay,
    count(*) AS cancelled_flights
FROM flights_with_status
WHERE departure_date >= DATE '2015-11-01' AND departure_date < DATE '2016-09-01'
    AND status = 'Cancelled'
GROUP BY ALL
ORDER BY otp, route
