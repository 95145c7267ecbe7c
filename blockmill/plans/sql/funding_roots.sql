WITH RECURSIVE {{payments}},
funders AS MATERIALIZED (
    SELECT address, nullif(payer, address) AS funder
    FROM (SELECT *, unnest([payer, payee]) AS address FROM payments)
    QUALIFY row_number() OVER (PARTITION BY address
        ORDER BY datetime, block_number, transaction_index, hash) = 1
),
families(address, funder, root, depth) AS (
    SELECT address, funder, address, 0 FROM funders WHERE funder IS NULL
    UNION ALL
    SELECT funders.address, funders.funder, root, depth + 1
    FROM families JOIN funders ON funders.funder = families.address
)
SELECT *, count(*) OVER (PARTITION BY root) AS family_size FROM families
