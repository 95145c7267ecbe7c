WITH {{distinct_tables}}
SELECT hash, t.block_number, t.datetime,
    CASE WHEN status THEN 'succeeded' WHEN NOT status THEN 'failed' ELSE 'unmatched' END AS outcome,
    gas_used, effective_gas_price
FROM transactions AS t
LEFT JOIN receipts AS r ON transaction_hash = hash
    AND abs(epoch(t.datetime) - epoch(r.datetime)) <= 3600
