blocks AS (SELECT DISTINCT * FROM raw_blocks),
transactions AS (SELECT DISTINCT * FROM raw_transactions),
receipts AS (SELECT DISTINCT * FROM raw_receipts)
