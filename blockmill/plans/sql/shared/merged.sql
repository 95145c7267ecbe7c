{{files}},
{{stored}},
-- The tables after merging in the last file of each key that meets a condition.
incoming AS (
    SELECT entity, record_key, height AS block_number, block_hash, datetime,
        'load-2' AS _invocation_id
    FROM readable JOIN marks USING (entity)
    WHERE record_key IS NOT NULL AND :argument
    QUALIFY write_id = max(write_id) OVER (PARTITION BY entity, record_key)
),
merged AS (
    SELECT entity, record_key, count(*) AS copies, block_number, block_hash, datetime,
        _invocation_id
    FROM (FROM stored ANTI JOIN incoming USING (entity, record_key) UNION ALL FROM incoming)
    GROUP BY ALL
)
