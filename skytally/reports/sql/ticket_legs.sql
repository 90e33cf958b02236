-- uses: first_sales, first_flights
WITH net AS (
    SELECT ticket_no, flight_id, sum(amount)::DECIMAL(18, 2) AS net_amount
    FROM (SELECT DISTINCT * EXCLUDE (received_at) FROM ticket_flights)
    GROUP BY ALL
)
SELECT t.ticket_no, t.flight_id, (row_number() OVER trip)::INT AS leg_no, departure_airport,
    arrival_airport, scheduled_departure, scheduled_arrival, departure_date, fare_conditions,
    amount, net_amount, t.received_at AS sold_at,
    (departure_date - timezone('UTC', t.received_at)::DATE)::INT AS lead_days,
    EXISTS (FROM boarding_passes p WHERE p.flight_id = t.flight_id AND p.ticket_no = t.ticket_no)
        AS boarded,
    coalesce(
        departure_airport = lag(arrival_airport) OVER trip
        AND arrival_airport <> lag(departure_airport) OVER trip
        AND epoch_us(scheduled_departure) - epoch_us(lag(scheduled_arrival) OVER trip)
            BETWEEN 0 AND 86400000000,
        false
    ) AS connects
FROM first_sales t
JOIN net USING (ticket_no, flight_id)
JOIN first_flights f USING (flight_id)
WINDOW trip AS (PARTITION BY t.ticket_no ORDER BY scheduled_departure, t.flight_id)
