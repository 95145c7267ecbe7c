SELECT number, hash, datetime, gas_used FROM raw_blocks ORDER BY number DESC, hash LIMIT 5
