WITH {{files}}
FROM file_blocks
