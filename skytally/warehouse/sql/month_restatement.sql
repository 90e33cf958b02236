-- uses: flight_metrics, dictionary_refresh, lambert_distances
WITH september AS (
    SELECT departure_date, departure_airport, arrival_airport, aircraft_code, flight_no,
        count(*) FILTER (load_date IS NULL) AS flights, sum(revenue)::DECIMAL(18, 2) AS revenue,
        sum(boarded_count)::BIGINT AS boarded_count
    FROM (
        FROM capacity_deltas
        UNION ALL BY NAME FROM revenue_deltas
        UNION ALL BY NAME FROM traffic_deltas
    )
    WHERE departure_date BETWEEN DATE '2016-09-01' AND DATE '2016-09-30'
    GROUP BY ALL
), restated AS (
    SELECT s.* EXCLUDE (flights), flights * coalesce(c.capacity, 0) * g.distance_km AS ask,
        boarded_count * g.distance_km AS rpk
    FROM september s
    LEFT JOIN dictionary_refresh d ON d.dictionary = 'airport' AND d.code = s.departure_airport
    LEFT JOIN dictionary_refresh a ON a.dictionary = 'airport' AND a.code = s.arrival_airport
    LEFT JOIN dictionary_refresh c ON c.dictionary = 'aircraft' AND c.code = s.aircraft_code
    JOIN lambert_distances g
        ON g.lon1 = coalesce(d.longitude, 0) AND g.lat1 = coalesce(d.latitude, 0)
        AND g.lon2 = coalesce(a.longitude, 0) AND g.lat2 = coalesce(a.latitude, 0)
)
SELECT * FROM flight_metrics
WHERE departure_date NOT BETWEEN DATE '2016-09-01' AND DATE '2016-09-30'
UNION ALL BY NAME
SELECT * FROM restated WHERE ask <> 0 OR revenue <> 0 OR boarded_count <> 0
