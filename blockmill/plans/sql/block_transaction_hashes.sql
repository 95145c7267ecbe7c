WITH {{records rpc_responses}}
SELECT run_id, requested_number, hash, transaction_hashes FROM typed_blocks
