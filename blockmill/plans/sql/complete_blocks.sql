WITH {{responses rpc_responses}}
SELECT run_id, requested_number, block ->> 'hash' AS block_hash,
    len(transactions)::INTEGER AS transactions, len(receipts)::INTEGER AS receipts
FROM accepted
