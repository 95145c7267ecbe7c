WITH {{heads}},
holding AS (
    SELECT *, lead(poll_id) OVER (PARTITION BY requested_number ORDER BY poll_id) AS replaced_at
    FROM (SELECT DISTINCT requested_number, poll_id FROM head_responses)
),
first_polls AS (
    SELECT requested_number, holding.poll_id, min(heads.poll_id) AS run_id
    FROM holding JOIN heads ON heads.poll_id >= holding.poll_id AND head >= requested_number
    WHERE replaced_at IS NULL OR heads.poll_id < replaced_at
    GROUP BY ALL
),
seen AS (SELECT * FROM head_responses JOIN first_polls USING (requested_number, poll_id)),
{{responses seen}},
numbered AS (SELECT *, block ->> '$.number' AS written FROM accepted)
SELECT run_id AS poll_id, requested_number AS number, block ->> '$.hash' AS hash,
    block ->> '$.parentHash' AS parent_hash, len(transactions) AS transactions
FROM numbered
WHERE lower(regexp_extract(written, '^(?:0x)?\+?0*([0-9a-fA-F]+)$', 1))
    = lower(hex(requested_number))
