WITH split AS (
    SELECT line_id, raw_line, [trim(field, ' ') FOR field IN string_split(raw_line, ',')] AS f
    FROM ticket_exports
), checked AS (
    SELECT *,
        CASE
            WHEN coalesce(trim(raw_line, ' '), '') = '' THEN 'empty'
            WHEN len(f) <> 5 THEN 'field_count'
            WHEN NOT regexp_full_match(f[1], '[0-9]+') OR try_cast(f[1] AS BIGINT) IS NULL
                THEN 'ticket_no'
            WHEN NOT regexp_full_match(f[2], '[0-9]+') OR try_cast(f[2] AS BIGINT) IS NULL
                THEN 'flight_id'
            WHEN f[3] = '' THEN 'flight_no'
            WHEN NOT regexp_full_match(f[5], '-?[0-9]{1,8}(\.[0-9]{1,2})?') THEN 'amount'
            ELSE 'ok'
        END AS verdict,
        if(verdict = 'ok', f, NULL) AS good
    FROM split
)
SELECT line_id, verdict, good[1]::BIGINT AS ticket_no, good[2]::BIGINT AS flight_id,
    good[3] AS flight_no, good[4] AS fare_conditions, good[5]::DECIMAL(10, 2) AS amount
FROM checked
