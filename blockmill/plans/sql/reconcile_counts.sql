WITH {{records rpc_responses}}
SELECT 'blocks' AS entity, (SELECT count(*) FROM accepted) AS original,
    (SELECT count(*) FROM typed_blocks) AS transformed,
    (SELECT count(*) FROM landed_blocks) AS landed
UNION ALL
SELECT 'transactions', (SELECT count(*) FROM sent_transactions),
    (SELECT count(*) FROM typed_transactions), (SELECT count(*) FROM landed_transactions)
UNION ALL
SELECT 'receipts', (SELECT count(*) FROM sent_receipts),
    (SELECT count(*) FROM typed_receipts), (SELECT count(*) FROM landed_receipts)
UNION ALL
SELECT 'receipt_sets', (SELECT count(*) FROM accepted), (SELECT count(*) FROM typed_blocks), NULL
