WITH {{distinct_tables}},
facts AS (
    SELECT datetime, len(transaction_hashes) AS listed FROM blocks
    UNION ALL BY NAME
    SELECT datetime, lower(from_address) AS sender, value FROM transactions
    UNION ALL BY NAME
    SELECT datetime, status, contract_address, gas_used,
        (gas_used::UHUGEINT * effective_gas_price::UHUGEINT)::BIGNUM AS fee
    FROM receipts
)
SELECT {{utc_day datetime}} AS utc_day, count(listed) AS blocks,
    count(*) FILTER (listed = 0) AS empty_blocks,
    count(sender) AS transactions, count(DISTINCT sender) AS senders,
    coalesce(sum(value), 0) AS value_wei,
    count(*) FILTER (NOT status) AS failed,
    count(contract_address) FILTER (status) AS contracts_created,
    coalesce(sum(gas_used), 0) AS gas_used, {{amount coalesce(sum(fee), 0::BIGNUM)}} AS fee_wei
FROM facts GROUP BY utc_day
