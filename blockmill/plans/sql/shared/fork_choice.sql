{{distinct_tables}},
-- Every childless block walks down to each of its ancestors, as a candidate for their tip.
walks(hash, number, parent_hash, tip) AS (
    SELECT hash, number, parent_hash, {'number': number, 'datetime': datetime, 'hash': hash}
    FROM blocks AS leaf
    WHERE NOT EXISTS (FROM blocks WHERE parent_hash = leaf.hash AND number - 1 = leaf.number)
    UNION ALL
    SELECT blocks.hash, blocks.number, blocks.parent_hash, walks.tip
    FROM walks JOIN blocks ON blocks.hash = walks.parent_hash AND blocks.number = walks.number - 1
),
choice AS (
    SELECT hash, number, max(tip) AS best_tip,
        max(tip) = max(max(tip)) OVER (PARTITION BY number) AS canonical
    FROM walks GROUP BY hash, number
)
