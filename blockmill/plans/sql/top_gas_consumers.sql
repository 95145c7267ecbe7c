WITH {{distinct_tables}},
recipients AS (
    SELECT {{utc_day datetime}} AS utc_day, lower(to_address) AS address, count(*) AS calls,
        count(*) FILTER (NOT status) AS failed, sum(gas_used) AS gas_used
    FROM receipts WHERE to_address IS NOT NULL GROUP BY ALL
)
SELECT utc_day, (row_number() OVER (PARTITION BY utc_day ORDER BY gas_used DESC, address))::INTEGER
    AS gas_rank,
    address, calls, failed, gas_used,
    gas_used::DOUBLE / nullif(sum(gas_used) OVER (PARTITION BY utc_day), 0)::DOUBLE AS gas_share
FROM recipients
QUALIFY gas_rank <= 10
