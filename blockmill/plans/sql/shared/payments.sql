-- Successful transfers of coin between two different addresses.
payments AS MATERIALIZED (
    SELECT DISTINCT hash, datetime, block_number, transaction_index,
        lower(from_address) AS payer, lower(to_address) AS payee
    FROM raw_transactions
    WHERE value > 0 AND payer <> payee
        AND hash IN (SELECT transaction_hash FROM raw_receipts WHERE status)
),
addresses AS MATERIALIZED (SELECT payer AS address FROM payments UNION SELECT payee FROM payments)
