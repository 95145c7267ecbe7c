WITH {{distinct_tables}},
steps AS (
    SELECT block_hash, gas_used,
        cumulative_gas_used <> gas_used + lag(cumulative_gas_used, 1, 0)
            OVER (PARTITION BY block_hash ORDER BY transaction_index, transaction_hash) AS broken,
        unhex(nullif(regexp_extract(logs_bloom, '^0x([0-9a-fA-F]{512})$', 1), ''))::BIT AS bits
    FROM receipts
)
SELECT hash, number, count(block_hash) AS receipts,
    coalesce(sum(steps.gas_used), 0) AS receipts_gas,
    receipts_gas = blocks.gas_used AS gas_matches, count(*) FILTER (broken) AS broken_steps,
    CASE WHEN count(bits) = count(block_hash) THEN
        unhex(nullif(regexp_extract(logs_bloom, '^0x([0-9a-fA-F]{512})$', 1), ''))::BIT
            = coalesce(bit_or(bits), repeat('0', 2048)::BIT)
    END AS bloom_matches
FROM blocks LEFT JOIN steps ON block_hash = hash
GROUP BY hash, number, blocks.gas_used, logs_bloom
