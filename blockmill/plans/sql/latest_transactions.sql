SELECT hash, block_number, datetime, from_address, to_address, value
FROM raw_transactions
ORDER BY datetime DESC, block_number DESC, transaction_index DESC, hash
LIMIT 5
