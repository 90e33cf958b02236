-- uses: current_statuses, tickets_wide, boardings_wide, aircraft_daily_rollup
SELECT layer, coalesce(year(day) * 100 + month(day), 0)::INT AS departure_month,
    count(*) AS row_count, sum(l.revenue)::DECIMAL(18, 2) AS revenue,
    sum(l.passengers)::BIGINT AS passengers, sum(l.ask) AS ask, sum(l.rpk) AS rpk
FROM (
    SELECT 'flight_metrics', departure_date, revenue, boarded_count, ask, rpk FROM flight_metrics
    UNION ALL
    SELECT 'aircraft_daily_rollup', departure_date, revenue, boarded_count, ask, rpk
    FROM aircraft_daily_rollup
    UNION ALL SELECT 'flights_raw', NULL, NULL, NULL, NULL, NULL FROM flights_raw
    UNION ALL SELECT 'ticket_flights', NULL, amount, NULL, NULL, NULL FROM ticket_flights
    UNION ALL SELECT 'boarding_passes', NULL, NULL, 1, NULL, NULL FROM boarding_passes
    UNION ALL SELECT 'flights_enriched', departure_date, NULL, NULL, ask, NULL FROM flights_enriched
    UNION ALL
    SELECT 'current_statuses', departure_date, NULL, NULL, NULL, NULL FROM current_statuses
    UNION ALL SELECT 'tickets_wide', departure_date, amount, NULL, NULL, NULL FROM tickets_wide
    UNION ALL
    SELECT 'boardings_wide', departure_date, NULL, 1, NULL, distance_km FROM boardings_wide
) AS l(layer, day, revenue, passengers, ask, rpk)
GROUP BY ALL
