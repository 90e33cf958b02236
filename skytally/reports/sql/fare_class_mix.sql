-- uses: ticket_legs, flight_outcomes
WITH classes AS (
    SELECT l.departure_airport, l.arrival_airport,
        CASE translate(trim(fare_conditions, ' '), 'BCEFIMNORSTUY', 'bcefimnorstuy')
            WHEN 'economy' THEN 'Economy'
            WHEN 'comfort' THEN 'Comfort'
            WHEN 'business' THEN 'Business'
            ELSE 'Other'
        END AS fare_class,
        count(*) AS legs, sum(net_amount)::DECIMAL(18, 2) AS revenue,
        avg((NOT boarded)::INT) FILTER (flown) AS no_show_rate
    FROM ticket_legs l
    JOIN flight_outcomes USING (flight_id)
    GROUP BY ALL
)
SELECT departure_airport, arrival_airport, fare_class, legs, revenue,
    revenue::DOUBLE / nullif(sum(revenue) OVER (PARTITION BY departure_airport, arrival_airport), 0)
        AS revenue_share,
    no_show_rate
FROM classes
