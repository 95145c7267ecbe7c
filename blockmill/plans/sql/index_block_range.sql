WITH {{runs}},
asked AS (FROM rpc_responses SEMI JOIN run_heights USING (run_id, requested_number)),
{{records asked}}
SELECT 'blocks' AS entity, number::VARCHAR AS record_key, number AS block_number,
    hash AS block_hash, run_id
FROM landed_blocks
UNION ALL SELECT 'transactions', hash, block_number, block_hash, run_id FROM landed_transactions
UNION ALL SELECT 'receipts', transaction_hash, block_number, block_hash, run_id FROM landed_receipts
