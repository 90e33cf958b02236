-- uses: dated_metrics
WITH between_cities AS (
    SELECT m.*, coalesce(nullif(d.city, ''), departure_airport) AS from_city,
        coalesce(nullif(a.city, ''), arrival_airport) AS to_city
    FROM dated_metrics m
    LEFT JOIN airports d ON d.airport_code = departure_airport
    LEFT JOIN airports a ON a.airport_code = arrival_airport
), markets AS (
    SELECT least(from_city, to_city) AS city_a, greatest(from_city, to_city) AS city_b,
        count(DISTINCT (departure_airport, arrival_airport)) AS routes,
        sum(if(from_city <= to_city, boarded_count, 0))::BIGINT AS passengers_ab,
        sum(if(from_city <= to_city, 0, boarded_count))::BIGINT AS passengers_ba,
        sum(revenue)::DECIMAL(18, 2) AS revenue, sum(rpk) / nullif(sum(ask), 0) AS load_factor
    FROM between_cities
    GROUP BY ALL
)
SELECT *,
    sum(revenue) OVER (ORDER BY revenue DESC)::DOUBLE / sum(revenue) OVER () AS cumulative_share
FROM markets
WHERE revenue > 0
