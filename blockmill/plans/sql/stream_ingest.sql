WITH {{records rpc_responses}},
versions AS (
    SELECT 'blocks' AS entity, hash AS record_key, number AS block_number, hash AS block_hash,
        run_id, requested_number, 0 AS list_position
    FROM typed_blocks
    UNION ALL
    SELECT 'transactions', hash, block_number, block_hash, run_id, requested_number, list_position
    FROM decoded_transactions
    UNION ALL
    SELECT 'receipts', transaction_hash, block_number, block_hash, run_id, requested_number,
        list_position
    FROM decoded_receipts
)
SELECT entity, record_key, block_number, block_hash,
    CASE WHEN number = block_number THEN datetime END AS datetime, run_id
FROM versions JOIN typed_blocks USING (run_id, requested_number)
QUALIFY row_number() OVER (
    PARTITION BY entity, record_key
    ORDER BY run_id DESC, requested_number DESC, list_position DESC) = 1
