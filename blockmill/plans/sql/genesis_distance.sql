WITH RECURSIVE {{payments}},
reached(address, hops, origin) USING KEY (address) AS (
    SELECT DISTINCT '0x' || lower(address), 0, '0x' || lower(address) FROM genesis_alloc
    UNION ALL
    SELECT payee, min(hops) + 1, min(origin)
    FROM reached JOIN payments ON payer = address
    WHERE payee NOT IN (SELECT address FROM recurring.reached)
    GROUP BY payee
)
FROM reached
