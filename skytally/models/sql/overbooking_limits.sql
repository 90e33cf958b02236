-- Every number of tickets is tried, and the greatest safe one is kept.
-- uses: flight_economics, flight_outcomes
WITH services AS (
    SELECT e.departure_airport, e.arrival_airport, aircraft_code, capacity, count(*) AS flights,
        max(sold) AS most_sold,
        (sum(sum(boarded)) OVER route + 100) / (sum(sum(sold)) OVER route + 100) AS show_rate
    FROM flight_economics e
    JOIN flight_outcomes USING (flight_id)
    WHERE e.flown AND capacity > 0 AND sold > 0
    GROUP BY e.departure_airport, e.arrival_airport, aircraft_code, capacity
    WINDOW route AS (PARTITION BY e.departure_airport, e.arrival_airport)
)
SELECT * EXCLUDE (n), max(n) AS booking_limit
FROM (
    SELECT *, unnest(generate_series(capacity, ((capacity + 1) / show_rate)::BIGINT)) AS n
    FROM services
)
WHERE n = capacity OR list_sum([
    exp(lgamma(n + 1) - lgamma(k + 1) - lgamma(n - k + 1))
        * show_rate ^ k * (1 - show_rate) ^ (n - k)
    FOR k IN generate_series(capacity + 1, n)
]) <= 0.05
GROUP BY ALL
