-- uses: tickets_wide, boardings_wide
SELECT layer, (year(departure_date) * 100 + month(departure_date))::INT AS departure_month,
    count(*) AS row_count, count(DISTINCT flight_id) AS flights,
    min(departure_date) AS first_day, max(departure_date) AS last_day
FROM (
    SELECT 'tickets_wide' AS layer, flight_id, departure_date FROM tickets_wide
    UNION ALL SELECT 'boardings_wide', flight_id, departure_date FROM boardings_wide
)
GROUP BY ALL
