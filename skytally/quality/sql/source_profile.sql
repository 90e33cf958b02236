WITH cells AS (
    SELECT 'flights_raw' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM flights_raw)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'flight_statuses', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM flight_statuses)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'ticket_flights', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM ticket_flights)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'boarding_passes', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM boarding_passes)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT c.table_name, c.column_name, count(v.table_name) AS row_count,
    count(v.table_name) - count(cell) AS null_count,
    count(*) FILTER (trim(cell, ' ') = '') AS blank_count, count(DISTINCT cell) AS distinct_count,
    (max(length(cell)) FILTER (data_type = 'VARCHAR'))::INT AS max_length
FROM information_schema.columns c
LEFT JOIN cells v ON v.table_name = c.table_name AND v.column_name = c.column_name
WHERE c.table_name IN ('flights_raw', 'flight_statuses', 'ticket_flights', 'boarding_passes')
GROUP BY ALL
