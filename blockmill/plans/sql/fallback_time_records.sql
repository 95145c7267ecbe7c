WITH {{records rpc_responses}},
named AS (
    SELECT run_id, requested_number, 'transactions' AS entity, list_position, hash AS record_key,
        block_number
    FROM decoded_transactions
    UNION ALL
    SELECT run_id, requested_number, 'receipts', list_position, transaction_hash, block_number
    FROM decoded_receipts
)
SELECT named.*, first_number AS fallback_number, first_time AS datetime
FROM named
ANTI JOIN first_with_number USING (run_id, block_number)
JOIN first_of_run USING (run_id)
