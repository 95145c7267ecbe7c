WITH {{distinct_tables}}
SELECT t.hash, t.block_number, t.transaction_index, t.datetime,
    lower(t.from_address) AS from_address,
    lower(t.to_address) AS to_address, t.value, r.status, r.gas_used,
    lower(r.contract_address) AS contract_address, len(r.logs)::INTEGER AS log_count,
    lower(b.miner) AS miner,
    {{amount try(r.gas_used::HUGEINT * effective_gas_price::HUGEINT)}} AS fee_wei,
    {{amount try(r.gas_used::HUGEINT * base_fee_per_gas::HUGEINT)}} AS burnt_wei,
    {{amount try(r.gas_used::HUGEINT * (effective_gas_price - base_fee_per_gas)::HUGEINT)}}
        AS tip_wei
FROM transactions AS t
LEFT JOIN receipts AS r ON r.transaction_hash = t.hash AND r.block_hash = t.block_hash
LEFT JOIN blocks AS b ON b.hash = t.block_hash
