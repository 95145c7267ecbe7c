WITH {{distinct_tables}},
methods AS (
    SELECT lower(t.to_address) AS contract, lower(input[:10]) AS selector, count(*) AS calls,
        count(DISTINCT lower(t.from_address)) AS senders,
        count(*) FILTER (status) AS succeeded, count(*) FILTER (NOT status) AS failed,
        list(gas_used ORDER BY gas_used) FILTER (status) AS needed
    FROM transactions AS t LEFT JOIN receipts ON transaction_hash = hash
    WHERE t.to_address IS NOT NULL AND regexp_matches(input, '^0x[0-9a-fA-F]{8}')
    GROUP BY ALL
)
SELECT * EXCLUDE (needed), needed[(succeeded + 1) // 2] AS median_gas, needed[-1] AS max_gas
FROM methods
