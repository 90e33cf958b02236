-- uses: ticket_legs, flight_outcomes
WITH connections AS (
    SELECT b.departure_airport AS hub, b.net_amount,
        (year(b.departure_date) * 100 + month(b.departure_date))::INT AS departure_month,
        fa.cancelled OR fb.cancelled AS broken,
        fa.flown AND fb.flown AND fb.actual_departure < fa.actual_arrival + INTERVAL 30 MINUTE
            AS tight,
        tight AND a.boarded AND NOT b.boarded AS stranded
    FROM ticket_legs b
    JOIN ticket_legs a ON a.ticket_no = b.ticket_no AND a.leg_no = b.leg_no - 1
    JOIN flight_outcomes fa ON fa.flight_id = a.flight_id
    JOIN flight_outcomes fb ON fb.flight_id = b.flight_id
    WHERE b.connects
)
SELECT hub, departure_month, count(*) AS connections, count(*) FILTER (broken) AS with_cancellation,
    count(*) FILTER (tight) AS too_tight, count(*) FILTER (stranded) AS missed,
    coalesce(sum(net_amount) FILTER (stranded), 0)::DECIMAL(18, 2) AS missed_revenue
FROM connections
GROUP BY ALL
