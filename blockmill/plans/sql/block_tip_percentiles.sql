WITH {{distinct_tables}},
tips AS (
    SELECT hash, number, base_fee_per_gas,
        (effective_gas_price - base_fee_per_gas)::DECIMAL(38, 0) AS tip,
        sum(r.gas_used) OVER (PARTITION BY hash ORDER BY effective_gas_price) AS held,
        sum(r.gas_used) OVER (PARTITION BY hash) AS total
    FROM blocks JOIN receipts AS r ON block_hash = hash
    WHERE r.gas_used > 0 AND base_fee_per_gas IS NOT NULL
)
SELECT hash, number, base_fee_per_gas, count(*) AS receipts,
    min(tip) FILTER (held * 10 >= total) AS tip_p10,
    min(tip) FILTER (held * 2 >= total) AS tip_p50,
    min(tip) FILTER (held * 10 >= total * 9) AS tip_p90
FROM tips GROUP BY ALL
