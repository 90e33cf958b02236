-- uses: ticket_legs
WITH journeys AS (
    SELECT arg_min(departure_airport, leg_no) AS origin,
        arg_max(arrival_airport, leg_no) AS destination,
        if(count(*) > 1, arg_min(arrival_airport, leg_no), NULL) AS hub, sum(net_amount) AS revenue
    FROM (
        SELECT *,
            max(if(connects, 0, leg_no)) OVER (PARTITION BY ticket_no ORDER BY leg_no) AS opener
        FROM ticket_legs
    )
    GROUP BY ticket_no, opener
)
SELECT origin, destination, count(*) AS journeys, count(hub) AS connecting_journeys,
    sum(revenue)::DECIMAL(18, 2) AS revenue, first(hub ORDER BY through_hub DESC, hub) AS top_hub
FROM (
    SELECT *, count(hub) OVER (PARTITION BY origin, destination, hub) AS through_hub FROM journeys
)
GROUP BY ALL
