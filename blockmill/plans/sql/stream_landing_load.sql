WITH {{writes landing_files}}
SELECT entity, record_key, write_id, height AS block_number, block_hash, datetime
FROM readable
WHERE record_key IS NOT NULL
QUALIFY write_id = max(write_id) OVER (PARTITION BY entity, record_key)
