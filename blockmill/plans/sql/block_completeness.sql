WITH {{distinct_tables}},
lists AS (
    SELECT hash, number, list_distinct(transaction_hashes) AS wanted,
        coalesce((SELECT list(t.hash) FROM transactions AS t WHERE block_hash = blocks.hash), [])
            AS sent,
        coalesce((SELECT list(transaction_hash) FROM receipts WHERE block_hash = blocks.hash), [])
            AS executed
    FROM blocks
),
counts AS (
    SELECT hash, number, len(wanted) AS listed,
        len(list_filter(wanted, lambda tx: NOT list_contains(sent, tx))) AS missing_transactions,
        len(list_filter(wanted, lambda tx: NOT list_contains(executed, tx))) AS missing_receipts,
        len(list_filter(sent || executed, lambda tx: NOT list_contains(wanted, tx))) AS unlisted
    FROM lists
)
SELECT *, missing_transactions = 0 AND missing_receipts = 0 AND unlisted = 0 AS complete FROM counts
