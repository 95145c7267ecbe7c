WITH {{responses rpc_responses}},
declared(entity, names) AS (
    VALUES
        ('blocks', ['baseFeePerGas', 'difficulty', 'gasLimit', 'gasUsed', 'number', 'size',
            'timestamp', 'totalDifficulty']),
        ('transactions', ['blockNumber', 'chainId', 'gas', 'gasPrice', 'nonce', 'transactionIndex',
            'type', 'value']),
        ('receipts', ['blockNumber', 'cumulativeGasUsed', 'effectiveGasPrice', 'gasUsed', 'status',
            'transactionIndex', 'type'])
),
items AS (
    SELECT 'blocks' AS entity, block AS item FROM accepted
    UNION ALL SELECT 'transactions', item FROM sent_transactions
    UNION ALL SELECT 'receipts', item FROM sent_receipts
),
quantities AS (
    SELECT entity, field_name, item ->> field_name AS text,
        regexp_full_match(text, '(0x)?\+?[0-9a-fA-F]+') AS is_valid,
        regexp_full_match(text, '(0x)?\+?0+') AS is_zero,
        {{u64 text}} AS value
    FROM (SELECT entity, unnest(names) AS field_name FROM declared) LEFT JOIN items USING (entity)
)
SELECT entity, field_name, count(text) AS present,
    count(*) FILTER (NOT is_valid) AS invalid,
    count(*) FILTER (is_valid AND NOT is_zero AND value = 0) AS overflowed,
    count(*) FILTER (is_zero) AS zeros,
    coalesce(sum(value), 0) AS total,
    coalesce(max(value), 0) AS largest
FROM quantities GROUP BY ALL
