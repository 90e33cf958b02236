-- uses: capacity_deltas, revenue_deltas, traffic_deltas
SELECT departure_date, departure_airport, arrival_airport, aircraft_code, flight_no,
    sum(d.ask) AS ask, sum(d.revenue)::DECIMAL(18, 2) AS revenue,
    sum(d.boarded_count)::BIGINT AS boarded_count, sum(d.rpk) AS rpk, count(*) AS merged_rows
FROM (
    FROM capacity_deltas UNION ALL BY NAME FROM revenue_deltas UNION ALL BY NAME FROM traffic_deltas
) d
GROUP BY ALL
HAVING sum(d.ask) <> 0 OR sum(d.revenue) <> 0 OR sum(d.boarded_count) <> 0 OR sum(d.rpk) <> 0
