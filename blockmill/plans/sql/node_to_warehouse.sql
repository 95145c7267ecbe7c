WITH {{records rpc_responses}},
sent AS (SELECT block_number, count(*) AS txs, sum(value) AS value FROM landed_transactions
    GROUP BY ALL),
executed AS (
    SELECT block_number, count(*) AS receipts, count(*) FILTER (NOT status) AS failed,
        sum(len(logs)) AS logs
    FROM landed_receipts GROUP BY ALL
)
SELECT block_number, hash AS block_hash, gas_used AS block_gas_used,
    coalesce(txs, 0) AS tx_count, coalesce(value, 0) AS value_wei,
    coalesce(receipts, 0) AS receipt_count, coalesce(failed, 0) AS failed_count,
    coalesce(logs, 0)::BIGINT AS log_count
FROM (SELECT number AS block_number, hash, gas_used FROM landed_blocks)
FULL JOIN sent USING (block_number)
FULL JOIN executed USING (block_number)
