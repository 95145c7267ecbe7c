WITH {{responses rpc_responses}}
SELECT status_text, {{u64 status_text}} = 1 AS status, count(*) AS receipts
FROM (SELECT item ->> 'status' AS status_text FROM sent_receipts)
GROUP BY status_text
