WITH {{distinct_tables}}
SELECT r.transaction_hash, lower(r.contract_address) AS contract_address,
    lower(r.from_address) AS creator,
    r.block_number, r.datetime AS created_at,
    length(regexp_replace(creation.input, '^0x', '')) // 2 AS code_bytes,
    count(later.hash) AS calls, count(DISTINCT lower(later.from_address)) AS callers,
    min(later.datetime) AS first_call_at
FROM receipts AS r
LEFT JOIN transactions AS creation ON creation.hash = r.transaction_hash
LEFT JOIN transactions AS later ON lower(later.to_address) = lower(r.contract_address)
    AND (later.block_number, later.transaction_index) > (r.block_number, r.transaction_index)
WHERE r.status AND r.contract_address IS NOT NULL
GROUP BY ALL
