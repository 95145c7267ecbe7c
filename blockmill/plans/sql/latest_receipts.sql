SELECT transaction_hash, block_number, datetime, status, gas_used
FROM raw_receipts
ORDER BY datetime DESC, block_number DESC, transaction_index DESC, transaction_hash
LIMIT 5
