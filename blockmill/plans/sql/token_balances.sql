WITH {{logs}},
entries AS (
    SELECT *, to_address AS holder, amount AS change FROM fungible
    UNION ALL
    SELECT *, from_address, 0::BIGNUM - amount FROM fungible
)
SELECT token, holder, sum(change)::VARCHAR AS balance,
    count(DISTINCT (transaction_hash, log_position)) AS transfers, max(block_number) AS last_block
FROM entries
WHERE holder <> '0x' || repeat('0', 40)
GROUP BY token, holder
HAVING balance NOT IN ('0', '-0')
