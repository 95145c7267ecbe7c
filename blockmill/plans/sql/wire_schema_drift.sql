WITH {{responses rpc_responses}},
declared(entity, names) AS (
    VALUES
        ('blocks', ['baseFeePerGas', 'difficulty', 'extraData', 'gasLimit', 'gasUsed', 'hash',
            'logsBloom', 'miner', 'mixHash', 'nonce', 'number', 'parentHash', 'receiptsRoot',
            'sha3Uncles', 'size', 'stateRoot', 'timestamp', 'totalDifficulty', 'transactions',
            'transactionsRoot', 'uncles']),
        ('transactions', ['blockHash', 'blockNumber', 'chainId', 'from', 'gas', 'gasPrice', 'hash',
            'input', 'nonce', 'r', 's', 'to', 'transactionIndex', 'type', 'v', 'value']),
        ('receipts', ['blockHash', 'blockNumber', 'contractAddress', 'cumulativeGasUsed',
            'effectiveGasPrice', 'from', 'gasUsed', 'logs', 'logsBloom', 'status', 'to',
            'transactionHash', 'transactionIndex', 'type'])
),
items AS (
    SELECT requested_number, 'blocks' AS entity, block_json -> '$.result' AS item
    FROM opened WHERE block_error IS NULL
    UNION ALL
    SELECT requested_number, 'transactions',
        unnest(json_extract(block_json, '$.result.transactions[*]'))
    FROM opened WHERE block_error IS NULL
    UNION ALL
    SELECT requested_number, 'receipts', unnest(json_extract(receipts_json, '$.result[*]'))
    FROM opened WHERE receipts_error IS NULL
),
members AS (
    SELECT requested_number, entity, records,
        unnest(json_keys(item)) AS field_name, unnest(json_type(item, '$.*')) AS kind
    FROM (SELECT *, count(*) OVER (PARTITION BY entity) AS records FROM items
        WHERE json_type(item) = 'OBJECT')
)
SELECT entity, field_name,
    CASE WHEN kind = 'VARCHAR' THEN 'string'
        WHEN kind IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(kind)
    END AS json_type,
    count(*) AS occurrences, records,
    min(requested_number) AS first_number, max(requested_number) AS last_number,
    list_contains(names, field_name) AS known
FROM members JOIN declared USING (entity)
GROUP BY ALL
