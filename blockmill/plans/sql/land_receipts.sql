WITH {{records rpc_responses}}
SELECT * EXCLUDE (run_id, requested_number, list_position) FROM landed_receipts
