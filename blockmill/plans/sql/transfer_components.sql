WITH RECURSIVE {{payments}},
links AS MATERIALIZED (SELECT payer AS here, payee AS there FROM payments UNION SELECT payee, payer
    FROM payments),
-- The smallest address seen so far spreads along the links until nothing changes.
labels(address, component) USING KEY (address) AS (
    SELECT address, address FROM addresses
    UNION ALL
    SELECT there, min(labels.component)
    FROM labels
    JOIN links ON here = labels.address
    JOIN recurring.labels AS known ON known.address = there AND labels.component < known.component
    GROUP BY there
)
SELECT address, component, count(*) OVER (PARTITION BY component) AS component_size,
    (sum(paid) OVER (PARTITION BY component))::BIGINT AS component_payments
FROM labels LEFT JOIN (SELECT payer AS address, count(*) AS paid FROM payments GROUP BY ALL)
    USING (address)
