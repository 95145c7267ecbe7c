WITH nonces AS (
    SELECT chain_id, lower(from_address) AS sender, nonce, count(DISTINCT hash) AS hashes
    FROM raw_transactions GROUP BY ALL
),
steps AS (SELECT *, lag(nonce) OVER (PARTITION BY chain_id, sender ORDER BY nonce) AS before
    FROM nonces)
SELECT chain_id, sender, (before + 1)::DECIMAL(20, 0) AS first_nonce,
    (nonce - 1)::DECIMAL(20, 0) AS last_nonce, 'gap' AS kind, 0::BIGINT AS transactions
FROM steps WHERE nonce > before + 1
UNION ALL
SELECT chain_id, sender, nonce, nonce, 'reused', hashes FROM nonces WHERE hashes > 1
