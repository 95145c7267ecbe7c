WITH {{records rpc_responses}}
SELECT * EXCLUDE (run_id, requested_number) FROM landed_blocks
