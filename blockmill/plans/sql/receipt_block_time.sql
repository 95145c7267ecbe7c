WITH {{records rpc_responses}}
SELECT run_id, requested_number, list_position, transaction_hash, block_number, datetime,
    named_time IS NOT NULL AS block_in_run
FROM typed_receipts LEFT JOIN first_with_number USING (run_id, block_number)
