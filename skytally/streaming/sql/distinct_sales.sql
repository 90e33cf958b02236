SELECT DISTINCT ticket_no, flight_id, flight_no, fare_conditions, amount FROM ticket_flights
