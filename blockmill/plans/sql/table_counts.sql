SELECT (SELECT count(*) FROM raw_blocks) AS block_count,
    (SELECT count(*) FROM raw_transactions) AS tx_count,
    (SELECT count(*) FROM raw_receipts) AS receipt_count
