-- A row of the first delivery does not see parents of the second.
-- uses: flights_enriched, first_flights, first_sales
WITH cut AS (SELECT TIMESTAMPTZ '2016-09-15 00:00:00+00' AS cutoff), shares AS (
    SELECT departure_date, departure_airport, arrival_airport, aircraft_code, flight_no, ask,
        0 AS revenue, 0 AS boarded_count, 0 AS rpk
    FROM flights_enriched
    UNION ALL
    SELECT f.departure_date, f.departure_airport, f.arrival_airport, f.aircraft_code, t.flight_no,
        0, t.amount, 0, 0
    FROM (FROM ticket_flights, cut) t
    LEFT JOIN first_flights f
        ON f.flight_id = t.flight_id AND (f.received_at < cutoff OR t.received_at >= cutoff)
    UNION ALL
    SELECT f.departure_date, f.departure_airport, f.arrival_airport, f.aircraft_code, p.flight_no,
        0, 0, 1, coalesce(f.distance_km, 0)
    FROM (FROM boarding_passes, cut) p
    LEFT JOIN first_sales t ON t.flight_id = p.flight_id AND t.ticket_no = p.ticket_no
        AND (t.received_at < cutoff OR p.received_at >= cutoff)
    LEFT JOIN first_flights f
        ON f.flight_id = t.flight_id AND (f.received_at < cutoff OR p.received_at >= cutoff)
)
SELECT coalesce(departure_date, DATE '1970-01-01') AS departure_date,
    coalesce(departure_airport, '') AS departure_airport,
    coalesce(arrival_airport, '') AS arrival_airport, coalesce(aircraft_code, '') AS aircraft_code,
    flight_no, sum(s.ask) AS ask, sum(s.revenue)::DECIMAL(18, 2) AS revenue,
    sum(s.boarded_count)::BIGINT AS boarded_count, sum(s.rpk) AS rpk
FROM shares s
GROUP BY ALL
HAVING sum(s.ask) <> 0 OR sum(s.revenue) <> 0 OR sum(s.boarded_count) <> 0 OR sum(s.rpk) <> 0
