-- The 14 data tests on the three tables whose names start with the argument.
tested AS (
    SELECT 'raw_blocks' AS table_name,
        unnest(['base_fee_per_gas', 'number', 'hash', 'datetime']) AS column_name,
        unnest([base_fee_per_gas::VARCHAR, number::VARCHAR, hash, datetime::VARCHAR]) AS value
    FROM :argument_blocks
    UNION ALL
    SELECT 'raw_transactions', unnest(['hash', 'block_number', 'datetime']),
        unnest([hash, block_number::VARCHAR, datetime::VARCHAR])
    FROM :argument_transactions
    UNION ALL
    SELECT 'raw_receipts', unnest(['transaction_hash', 'block_number', 'datetime']),
        unnest([transaction_hash, block_number::VARCHAR, datetime::VARCHAR])
    FROM :argument_receipts
),
tests(table_name, test_name, column_names) AS (
    VALUES
        ('raw_blocks', 'not_null', ['base_fee_per_gas', 'number', 'hash', 'datetime']),
        ('raw_transactions', 'not_null', ['hash', 'block_number', 'datetime']),
        ('raw_receipts', 'not_null', ['transaction_hash', 'block_number', 'datetime']),
        ('raw_blocks', 'unique', ['number', 'hash']),
        ('raw_transactions', 'unique', ['hash']),
        ('raw_receipts', 'unique', ['transaction_hash'])
),
results AS (
    SELECT table_name, column_name, test_name,
        coalesce(sum(copies), 0)::BIGINT AS row_count,
        CASE test_name
            WHEN 'not_null' THEN coalesce(sum(copies) FILTER (value IS NULL), 0)
            ELSE count(value) FILTER (copies > 1)
        END::BIGINT AS failures,
        coalesce(sum(copies) FILTER (value IS NOT NULL AND copies > 1), 0)::BIGINT AS failing_rows,
        failures = 0 AS passed
    FROM (SELECT table_name, test_name, unnest(column_names) AS column_name FROM tests)
    LEFT JOIN (SELECT *, count(*) AS copies FROM tested GROUP BY ALL)
        USING (table_name, column_name)
    GROUP BY table_name, column_name, test_name
)
