-- uses: ticket_legs
SELECT departure_airport, arrival_airport,
    (year(departure_date) * 100 + month(departure_date))::INT AS departure_month, days_before,
    count(*) FILTER (lead_days >= days_before) AS legs_sold,
    coalesce(sum(amount) FILTER (lead_days >= days_before), 0)::DECIMAL(18, 2) AS revenue,
    count(*) FILTER (lead_days >= days_before) / count(*) AS sold_share
FROM (SELECT *, unnest([90, 60, 30, 14, 7, 3, 1, 0]) AS days_before FROM ticket_legs)
GROUP BY ALL
