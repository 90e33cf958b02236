-- uses: current_statuses, aircraft_daily_rollup
SELECT layer, row_count, revenue::DECIMAL(18, 2) AS revenue, passengers::BIGINT AS passengers
FROM (
    SELECT 'flights_raw', count(*), NULL, NULL FROM flights_raw
    UNION ALL SELECT 'ticket_flights', count(*), coalesce(sum(amount), 0), NULL FROM ticket_flights
    UNION ALL SELECT 'boarding_passes', count(*), NULL, count(*) FROM boarding_passes
    UNION ALL SELECT 'flights_enriched', count(*), NULL, NULL FROM flights_enriched
    UNION ALL SELECT 'current_statuses', count(*), NULL, NULL FROM current_statuses
    UNION ALL SELECT 'tickets_wide', count(*), coalesce(sum(amount), 0), NULL FROM tickets_wide
    UNION ALL SELECT 'boardings_wide', count(*), NULL, count(*) FROM boardings_wide
    UNION ALL
    SELECT 'flight_metrics', count(*), coalesce(sum(revenue), 0), coalesce(sum(boarded_count), 0)
    FROM flight_metrics
    UNION ALL
    SELECT 'aircraft_daily_rollup', count(*), coalesce(sum(revenue), 0),
        coalesce(sum(boarded_count), 0)
    FROM aircraft_daily_rollup
) AS totals(layer, row_count, revenue, passengers)
