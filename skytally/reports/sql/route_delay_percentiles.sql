-- uses: flight_outcomes
SELECT departure_airport, arrival_airport, flights,
    delays[(flights * 50 + 99) // 100] AS p50, delays[(flights * 90 + 99) // 100] AS p90,
    delays[(flights * 99 + 99) // 100] AS p99, delays[flights] AS max_delay, avg_recovered
FROM (
    SELECT departure_airport, arrival_airport, count(*) AS flights,
        list(departure_delay ORDER BY departure_delay) AS delays,
        avg(departure_delay - arrival_delay) FILTER (actual_arrival > actual_departure)
            AS avg_recovered
    FROM flight_outcomes
    WHERE flown
    GROUP BY ALL
)
