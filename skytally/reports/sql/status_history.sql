-- uses: ranked_statuses
WITH versions AS (
    FROM ranked_statuses
    QUALIFY version_rank = max(version_rank) OVER (PARTITION BY flight_id, updated_at)
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY flight_id ORDER BY updated_at)
        - row_number() OVER (PARTITION BY flight_id, status ORDER BY updated_at) AS island
    FROM versions
), periods AS (
    SELECT flight_id, status, island, min(updated_at) AS valid_from, count(*) AS versions
    FROM islands
    GROUP BY ALL
)
SELECT flight_id, (row_number() OVER in_time)::INT AS period_no, status, valid_from,
    lead(valid_from) OVER in_time AS valid_to, versions
FROM periods
WINDOW in_time AS (PARTITION BY flight_id ORDER BY valid_from)
