WITH {{files}}
FROM file_transactions
