WITH {{distinct_tables}},
pauses AS (
    SELECT *, lower(from_address) AS sender,
        epoch(datetime) - epoch(lag(datetime)
            OVER (PARTITION BY lower(from_address) ORDER BY datetime)) AS pause
    FROM transactions
),
numbered AS (
    SELECT *, count(*) FILTER (pause > 60) OVER (PARTITION BY sender ORDER BY datetime) AS burst
    FROM pauses
)
SELECT sender, min(datetime) AS burst_start, max(datetime) AS burst_end, count(*) AS transactions,
    count(DISTINCT lower(to_address)) AS recipients, sum(value) AS value_wei
FROM numbered GROUP BY sender, burst
