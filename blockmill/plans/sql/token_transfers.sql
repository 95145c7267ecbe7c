WITH {{logs}}
SELECT transaction_hash, log_position, block_number, datetime, token, from_address, to_address,
    amount::VARCHAR AS amount
FROM fungible
