-- Every row of the three tables, named alike.
stored AS (
    SELECT 'blocks' AS entity, hash AS record_key, number AS block_number, hash AS block_hash,
        datetime, _invocation_id
    FROM raw_blocks
    UNION ALL
    SELECT 'transactions', hash, block_number, block_hash, datetime, _invocation_id
    FROM raw_transactions
    UNION ALL
    SELECT 'receipts', transaction_hash, block_number, block_hash, datetime, _invocation_id
    FROM raw_receipts
),
marks AS (
    SELECT entity, coalesce(max(datetime), make_timestamptz(0)) AS mark
    FROM (VALUES ('blocks'), ('transactions'), ('receipts')) AS entities(entity)
    LEFT JOIN stored USING (entity)
    GROUP BY entity
)
