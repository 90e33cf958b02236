-- uses: tickets_wide, flight_outcomes, flight_metrics
WITH bucketed AS (
    SELECT (year(t.departure_date) * 100 + month(t.departure_date))::INT AS departure_month, amount,
        CASE
            WHEN o.flight_id IS NULL THEN 'unknown_flight'
            WHEN o.status = 'Cancelled' THEN 'cancelled'
            WHEN EXISTS (
                FROM boarding_passes p WHERE p.flight_id = t.flight_id AND p.ticket_no = t.ticket_no
            ) THEN 'boarded'
            WHEN o.flown THEN 'no_show'
            ELSE 'open'
        END AS bucket
    FROM tickets_wide t
    LEFT JOIN flight_outcomes o ON o.flight_id = t.flight_id
), booked AS (
    SELECT (year(departure_date) * 100 + month(departure_date))::INT AS departure_month,
        sum(revenue) AS total
    FROM flight_metrics
    GROUP BY ALL
)
SELECT departure_month, bucket, count(*) AS ticket_rows, sum(amount)::DECIMAL(18, 2) AS revenue,
    coalesce(total, 0)::DECIMAL(18, 2) AS mart_revenue
FROM bucketed
LEFT JOIN booked USING (departure_month)
GROUP BY ALL
