WITH starts AS (
    SELECT flight_id, received_at AS first_scan
    FROM (SELECT DISTINCT flight_id, received_at FROM boarding_passes)
    QUALIFY coalesce(
        received_at > lag(received_at) OVER (PARTITION BY flight_id ORDER BY received_at)
            + INTERVAL 10 MINUTE,
        true
    )
)
SELECT p.flight_id, first_scan, max(received_at) AS last_scan, count(*) AS scans,
    count(DISTINCT ticket_no) AS passengers
FROM boarding_passes p
ASOF JOIN starts s ON s.flight_id = p.flight_id AND p.received_at >= s.first_scan
GROUP BY ALL
