WITH {{distinct_tables}}
SELECT coalesce(t.hash, r.transaction_hash) AS hash,
    CASE WHEN r.transaction_hash IS NULL THEN 'no_receipt'
        WHEN t.hash IS NULL THEN 'no_transaction'
        WHEN t.block_hash <> r.block_hash OR t.block_number <> r.block_number
            OR t.transaction_index <> r.transaction_index THEN 'other_place'
        WHEN t.datetime <> r.datetime THEN 'other_time'
        WHEN t.gas_price <> r.effective_gas_price THEN 'other_price'
    END AS problem,
    t.block_number AS tx_block_number, r.block_number AS receipt_block_number
FROM transactions AS t FULL JOIN receipts AS r ON t.hash = r.transaction_hash
WHERE problem IS NOT NULL
