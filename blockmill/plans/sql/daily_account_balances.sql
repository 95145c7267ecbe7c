WITH {{distinct_tables}},
executed AS (
    SELECT {{utc_day t.datetime}} AS utc_day, lower(t.from_address) AS payer,
        lower(coalesce(t.to_address, contract_address)) AS payee,
        CASE WHEN status THEN value ELSE 0 END::HUGEINT AS moved,
        (gas_used::UHUGEINT * effective_gas_price::UHUGEINT)::BIGNUM AS fee
    FROM transactions AS t
    JOIN receipts AS r ON r.transaction_hash = t.hash AND r.block_hash = t.block_hash
),
entries AS (
    SELECT payer AS address, utc_day, (-moved)::BIGNUM - fee AS amount FROM executed
    UNION ALL
    SELECT payee, utc_day, moved::BIGNUM FROM executed WHERE moved > 0 AND payee IS NOT NULL
),
ledger AS (
    FROM entries
    UNION ALL
    SELECT '0x' || lower(address), '-infinity'::DATE, {{bignum balance}} FROM genesis_alloc
)
SELECT address, days.utc_day,
    {{amount sum(amount) FILTER (ledger.utc_day = days.utc_day)}} AS change_wei,
    {{amount sum(amount) FILTER (ledger.utc_day <= days.utc_day)}} AS balance_wei
FROM (SELECT DISTINCT address, utc_day FROM entries) AS days JOIN ledger USING (address)
GROUP BY address, days.utc_day
