WITH {{responses rpc_responses}}
SELECT run_id, count(*) AS heights, count(block) AS blocks, count(*) - count(block) AS rejected,
    coalesce(sum(len(transactions)), 0)::BIGINT AS transactions,
    coalesce(sum(len(receipts)), 0)::BIGINT AS receipts
FROM checked LEFT JOIN accepted USING (run_id, requested_number)
GROUP BY run_id
