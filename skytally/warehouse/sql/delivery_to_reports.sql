-- A row sees the parents and dictionary versions of its own and of earlier deliveries.
-- uses: dictionary_versions, lambert_distances, ranked_statuses
WITH deliveries(delivery, since, until) AS (
    VALUES (1, TIMESTAMPTZ '-infinity', TIMESTAMPTZ '2016-04-01 00:00:00+00'),
        (2, TIMESTAMPTZ '2016-04-01 00:00:00+00', TIMESTAMPTZ '2016-09-15 00:00:00+00'),
        (3, TIMESTAMPTZ '2016-09-15 00:00:00+00', TIMESTAMPTZ 'infinity')
), entries AS (
    SELECT delivery, v.*
    FROM deliveries JOIN dictionary_versions v ON coalesce(changed_at < until, true)
    QUALIFY version_rank = max(version_rank) OVER (PARTITION BY delivery, dictionary, code)
), flights AS (
    SELECT f.*, n.delivery, g.distance_km, coalesce(c.capacity, 0) * g.distance_km AS ask,
        strftime(timezone('UTC', scheduled_departure), '%Y%m')::INT AS departure_month
    FROM flights_raw f
    JOIN deliveries n ON f.received_at >= since AND f.received_at < until
    LEFT JOIN entries d
        ON (d.delivery, d.dictionary, d.code) = (n.delivery, 'airport', departure_airport)
    LEFT JOIN entries a
        ON (a.delivery, a.dictionary, a.code) = (n.delivery, 'airport', arrival_airport)
    LEFT JOIN entries c
        ON (c.delivery, c.dictionary) = (n.delivery, 'aircraft')
        AND c.code = coalesce(aircraft_code, '')
    JOIN lambert_distances g
        ON g.lon1 = coalesce(d.longitude, 0) AND g.lat1 = coalesce(d.latitude, 0)
        AND g.lon2 = coalesce(a.longitude, 0) AND g.lat2 = coalesce(a.latitude, 0)
), parents AS (
    SELECT * FROM flights JOIN deliveries USING (delivery)
    QUALIFY row_number() OVER (
        PARTITION BY flight_id
        ORDER BY received_at, flight_no, scheduled_departure, scheduled_arrival,
            departure_airport, arrival_airport, aircraft_code NULLS FIRST
    ) = 1
), shares AS (
    SELECT received_at, departure_month, departure_airport, arrival_airport, ask,
        0 AS amount, 0 AS passes, 0 AS km
    FROM flights
    UNION ALL
    SELECT t.received_at, departure_month, departure_airport, arrival_airport, 0, amount, 0, 0
    FROM ticket_flights t JOIN parents f ON f.flight_id = t.flight_id AND t.received_at >= f.since
    UNION ALL
    SELECT p.received_at, departure_month, departure_airport, arrival_airport, 0, 0, 1, distance_km
    FROM boarding_passes p
    JOIN parents f ON f.flight_id = p.flight_id AND p.received_at >= f.since
    JOIN deliveries n ON p.received_at >= n.since AND p.received_at < n.until
    SEMI JOIN ticket_flights t
        ON t.flight_id = p.flight_id AND t.ticket_no = p.ticket_no AND t.received_at < n.until
), sums AS (
    SELECT delivery, departure_month, departure_airport, arrival_airport, sum(s.ask) AS ask,
        sum(amount)::DECIMAL(18, 2) AS revenue, sum(passes)::BIGINT AS boarded_count, sum(km) AS rpk
    FROM deliveries JOIN shares s ON received_at < until
    GROUP BY ALL
), per_service AS (
    SELECT delivery, s.* FROM deliveries JOIN ranked_statuses s ON received_at < until
    QUALIFY version_rank = max(version_rank) OVER (PARTITION BY delivery, flight_no, departure_date)
), per_flight AS (
    FROM per_service
    QUALIFY version_rank = max(version_rank) OVER (PARTITION BY delivery, flight_id)
), delays AS (
    SELECT n.delivery, departure_month, departure_airport, arrival_airport, status,
        floor(epoch(actual_departure) / 60) - floor(epoch(f.scheduled_departure) / 60) AS delay
    FROM deliveries n
    JOIN flights f ON f.delivery <= n.delivery
    LEFT JOIN per_flight s ON s.delivery = n.delivery AND s.flight_id = f.flight_id
), tallies AS (
    SELECT delivery, departure_month, departure_airport, arrival_airport, count(*) AS total_flights,
        count(*) FILTER (delay <= 15) / count(*) AS otp, avg(delay) FILTER (delay > 0) AS avg_delay,
        count(*) FILTER (status = 'Cancelled') AS cancelled_flights
    FROM delays
    GROUP BY ALL
)
SELECT r.delivery, departure_month, departure_airport || ' - ' || arrival_airport AS route,
    coalesce(d.city, '') AS dep_city, coalesce(a.city, '') AS arr_city, ask, revenue, boarded_count,
    rpk, total_flights, otp, avg_delay, cancelled_flights
FROM (FROM tallies NATURAL JOIN sums) r
LEFT JOIN entries d
    ON (d.delivery, d.dictionary, d.code) = (r.delivery, 'airport', departure_airport)
LEFT JOIN entries a ON (a.delivery, a.dictionary, a.code) = (r.delivery, 'airport', arrival_airport)
