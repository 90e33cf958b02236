SELECT to_timestamp((floor(epoch(received_at) / 86400) - days_back) * 86400) AS window_start,
    flight_no, count(*) AS ticket_rows, count(*) FILTER (amount < 0) AS refund_rows,
    sum(amount)::DECIMAL(18, 2) AS revenue
FROM (SELECT *, unnest(range(7)) AS days_back FROM ticket_flights)
GROUP BY ALL
