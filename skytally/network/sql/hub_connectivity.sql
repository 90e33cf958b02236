-- uses: flight_outcomes
SELECT a.flight_id, a.arrival_airport AS hub, count(b.flight_id) AS onward_flights,
    count(DISTINCT b.arrival_airport) AS onward_airports,
    first(b.flight_id ORDER BY b.scheduled_departure, b.flight_id) AS next_flight_id
FROM flight_outcomes a
LEFT JOIN flight_outcomes b
    ON NOT b.cancelled AND b.departure_airport = a.arrival_airport
    AND b.arrival_airport <> a.departure_airport
    AND b.scheduled_departure >= a.scheduled_arrival + INTERVAL 40 MINUTE
    AND b.scheduled_departure <= a.scheduled_arrival + INTERVAL 6 HOUR
WHERE NOT a.cancelled
GROUP BY ALL
