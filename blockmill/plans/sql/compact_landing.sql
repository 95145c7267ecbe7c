WITH {{files}}
SELECT entity, coalesce(height // 10000, -1) AS block_bucket, count(*) AS records,
    count(DISTINCT record_key) AS distinct_keys, min(height) AS first_number,
    max(height) AS last_number,
    coalesce(sum((doc ->> (CASE entity WHEN 'transactions' THEN 'gas'
        ELSE 'gas_used' END))::DECIMAL(20, 0)), 0)
        AS gas_total
FROM readable GROUP BY entity, block_bucket
