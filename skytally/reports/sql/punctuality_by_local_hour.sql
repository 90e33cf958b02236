-- uses: flight_outcomes
WITH local AS (
    SELECT o.*, timezone(coalesce(z.name, 'UTC'), scheduled_departure) AS wall_clock
    FROM flight_outcomes o
    LEFT JOIN airports a ON a.airport_code = departure_airport
    LEFT JOIN (SELECT DISTINCT name FROM pg_timezone_names()) z ON z.name = a.timezone
)
SELECT departure_airport, isodow(wall_clock)::INT AS local_weekday,
    hour(wall_clock)::INT AS local_hour,
    count(*) AS total_flights, count(*) FILTER (departure_delay <= 15) / count(*) AS otp,
    avg(departure_delay) FILTER (departure_delay > 0) AS avg_delay
FROM local
GROUP BY ALL
