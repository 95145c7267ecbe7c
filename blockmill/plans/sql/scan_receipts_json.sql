WITH {{files}}
FROM file_receipts
