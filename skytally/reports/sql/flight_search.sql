SELECT flight_id, flight_no, departure_airport || ' - ' || arrival_airport AS route, airport_name,
    scheduled_departure, aircraft_code
FROM flights_raw
JOIN airports ON airport_code = departure_airport
WHERE scheduled_departure >= TIMESTAMPTZ '2016-09-01 00:00:00+00'
    AND scheduled_departure < TIMESTAMPTZ '2016-10-01 00:00:00+00'
    AND aircraft_code IS NOT NULL AND scheduled_arrival > scheduled_departure
    AND contains(airport_name, 'International')
