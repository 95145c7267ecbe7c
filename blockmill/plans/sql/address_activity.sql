WITH {{distinct_tables}},
roles AS (
    SELECT lower(from_address) AS address, lower(to_address) AS other, true AS sends, value,
        datetime
    FROM transactions
    UNION ALL
    SELECT lower(to_address), lower(from_address), false, value, datetime
    FROM transactions WHERE to_address IS NOT NULL
)
SELECT address, count(*) FILTER (sends) AS sent, count(*) FILTER (NOT sends) AS received,
    coalesce(sum(value) FILTER (sends), 0) AS wei_sent,
    coalesce(sum(value) FILTER (NOT sends), 0) AS wei_received,
    count(DISTINCT other) FILTER (other <> address) AS counterparties,
    min(datetime) AS first_seen, max(datetime) AS last_seen,
    count(DISTINCT {{utc_day datetime}}) AS active_days
FROM roles GROUP BY address
