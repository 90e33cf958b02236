-- A row counts at the close if it and all its parents had arrived by then.
-- uses: flights_enriched, first_flights, first_sales
WITH shares AS (
    SELECT departure_date, departure_airport, arrival_airport, aircraft_code, flight_no, ask,
        0 AS revenue, 0 AS passengers, received_at AS known_at
    FROM flights_enriched
    UNION ALL
    SELECT departure_date, departure_airport, arrival_airport, aircraft_code, t.flight_no, 0,
        amount, 0, greatest(t.received_at, f.received_at)
    FROM ticket_flights t JOIN first_flights f USING (flight_id)
    UNION ALL
    SELECT departure_date, departure_airport, arrival_airport, aircraft_code, p.flight_no, 0, 0, 1,
        greatest(p.received_at, t.received_at, f.received_at)
    FROM boarding_passes p
    JOIN first_sales t USING (flight_id, ticket_no)
    JOIN first_flights f USING (flight_id)
), marts AS (
    SELECT at_close, departure_date, departure_airport, arrival_airport, aircraft_code, flight_no,
        sum(ask) AS ask, sum(revenue) AS revenue, sum(passengers) AS passengers
    FROM (SELECT *, unnest([true, false]) AS at_close FROM shares)
    WHERE departure_date BETWEEN DATE '2016-09-01' AND DATE '2016-09-30'
        AND (NOT at_close OR known_at < TIMESTAMPTZ '2016-10-01 00:00:00+00')
    GROUP BY ALL
)
SELECT departure_airport, arrival_airport,
    sum(if(at_close, revenue, 0))::DECIMAL(18, 2) AS revenue_at_close,
    sum(if(at_close, 0, revenue))::DECIMAL(18, 2) AS revenue_final,
    sum(if(at_close, passengers, 0))::BIGINT AS passengers_at_close,
    sum(if(at_close, 0, passengers))::BIGINT AS passengers_final,
    sum(if(at_close, ask, 0)) AS ask_at_close, sum(if(at_close, 0, ask)) AS ask_final,
    revenue_at_close <> revenue_final OR passengers_at_close <> passengers_final AS changed
FROM marts
WHERE ask <> 0 OR revenue <> 0 OR passengers <> 0
GROUP BY departure_airport, arrival_airport
