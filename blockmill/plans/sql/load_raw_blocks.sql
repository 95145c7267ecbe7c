WITH {{files}}
SELECT *, 'load-1' AS _invocation_id FROM file_blocks
