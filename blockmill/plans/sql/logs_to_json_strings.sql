WITH {{records rpc_responses}}
SELECT run_id, requested_number, list_position, transaction_hash,
    (generate_subscripts(logs, 1) - 1)::INTEGER AS log_position, unnest(logs) AS log_text
FROM decoded_receipts
