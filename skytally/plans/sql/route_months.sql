-- Sums and class of each route and month with positive revenue.
-- uses: dated_metrics
WITH sums AS (
    SELECT departure_month, departure_airport, arrival_airport, sum(ask) AS ask,
        sum(revenue)::DECIMAL(18, 2) AS revenue, sum(boarded_count)::BIGINT AS boarded_count,
        sum(rpk) AS rpk
    FROM dated_metrics
    GROUP BY ALL
)
SELECT *,
    if(rpk = 0, 'inf'::DOUBLE, round(revenue::DOUBLE / rpk, 9)) AS fare,
    CASE WHEN ask <> 0 THEN round(rpk / ask, 9) WHEN rpk > 0 THEN 'inf'::DOUBLE END AS fill,
    CASE
        WHEN fare >= 11 AND fill >= 0.7 THEN 'Healthy'
        WHEN fare >= 11 AND fill < 0.7 THEN 'Demand Issue'
        WHEN fare < 11 AND fill >= 0.699999 THEN 'Pricing Issue'
        ELSE 'Poor'
    END AS performance
FROM sums
WHERE revenue > 0
