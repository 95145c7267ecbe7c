WITH {{responses rpc_responses}}
SELECT run_id, requested_number,
    CASE WHEN block_fault IS NULL THEN 'receipts' ELSE 'block' END AS stage,
    coalesce(block_fault, receipts_fault) AS reason
FROM checked WHERE NOT is_accepted
