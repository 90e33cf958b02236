SELECT flight_no, count(*) AS estimated_rows, (SELECT count(*) FROM ticket_flights) AS total_rows
FROM ticket_flights
GROUP BY flight_no
HAVING count(*) * 200 >= (SELECT count(*) FROM ticket_flights)
