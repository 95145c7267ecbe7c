WITH described AS (
    SELECT 'raw_blocks' AS table_name, row_number() OVER () AS ordinal, column_name, column_type,
        (SELECT count(*) FROM raw_blocks) AS row_count
    FROM (DESCRIBE raw_blocks)
    UNION ALL
    SELECT 'raw_transactions', row_number() OVER (), column_name, column_type,
        (SELECT count(*) FROM raw_transactions)
    FROM (DESCRIBE raw_transactions)
    UNION ALL
    SELECT 'raw_receipts', row_number() OVER (), column_name, column_type,
        (SELECT count(*) FROM raw_receipts)
    FROM (DESCRIBE raw_receipts)
)
SELECT table_name, ordinal::INTEGER AS ordinal, column_name,
    CASE column_type
        WHEN 'VARCHAR' THEN 'string'
        WHEN 'VARCHAR[]' THEN 'array<string>'
        WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp'
        ELSE lower(column_type)
    END AS data_type,
    row_count
FROM described
