WITH {{files}}
SELECT entity, record_key, height AS block_number, block_hash, 'load-1' AS _invocation_id
FROM readable
