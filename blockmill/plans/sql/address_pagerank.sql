WITH RECURSIVE {{payments}},
shares AS MATERIALIZED (
    SELECT payer, payee, count(*) / sum(count(*)) OVER (PARTITION BY payer) AS share
    FROM payments GROUP BY payer, payee
),
size AS MATERIALIZED (SELECT count(*) AS n FROM addresses),
scores(step, address, score) AS (
    SELECT 0, address, 1 / n FROM addresses, size
    UNION ALL
    SELECT step + 1, address, 0.15 / n + 0.85 * (coalesce(passed, 0) + coalesce(stranded, 0) / n)
    FROM scores
    LEFT JOIN (
        SELECT payee AS address, sum(score * share) AS passed
        FROM scores JOIN shares ON payer = scores.address GROUP BY payee
    ) USING (address),
    (SELECT sum(score) AS stranded FROM scores ANTI JOIN shares ON payer = address),
    size
    WHERE step < 20
)
SELECT address, score, (SELECT count(*) FROM shares WHERE payee = address) AS payers
FROM scores WHERE step = 20
