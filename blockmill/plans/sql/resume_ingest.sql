WITH {{responses rpc_responses}}
SELECT requested_number, CASE WHEN is_accepted THEN 'loaded' ELSE 'rejected' END AS state,
    count(*) OVER (PARTITION BY requested_number) AS attempts, run_id,
    block ->> 'hash' AS block_hash, len(transactions) AS tx_count, len(receipts) AS receipt_count
FROM checked LEFT JOIN accepted USING (run_id, requested_number)
QUALIFY row_number() OVER (PARTITION BY requested_number ORDER BY is_accepted DESC, run_id DESC) = 1
