WITH last_calls AS (
    FROM rpc_calls
    QUALIFY call_id = max(call_id) OVER (PARTITION BY run_id, requested_number, rpc_method)
)
SELECT run_id, requested_number, greatest(b.sent_at, r.sent_at) AS fetched_at,
    b.call_body AS block_body,
    CASE WHEN b.call_id IS NULL THEN 'missing' ELSE b.call_error END AS block_error,
    r.call_body AS receipts_body,
    CASE WHEN r.call_id IS NULL THEN 'missing' ELSE r.call_error END AS receipts_error
FROM (FROM last_calls WHERE rpc_method = 'eth_getBlockByNumber') AS b
FULL JOIN (FROM last_calls WHERE rpc_method = 'eth_getBlockReceipts') AS r
    USING (run_id, requested_number)
