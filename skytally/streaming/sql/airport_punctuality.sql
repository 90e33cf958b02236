-- uses: flight_outcomes
SELECT departure_airport, departure_date, count(*) AS total_flights,
    count(*) FILTER (departure_delay <= 15) AS on_time,
    count(*) FILTER (departure_delay > 15) AS late,
    count(*) FILTER (cancelled) AS cancelled_flights, on_time / total_flights AS otp
FROM flight_outcomes
GROUP BY departure_airport, departure_date
