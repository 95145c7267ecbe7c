WITH {{distinct_tables}}
SELECT child.hash, child.number,
    CASE WHEN parent.hash IS NOT NULL THEN 'linked'
        WHEN child.number - 1 IN (SELECT number FROM blocks) THEN 'wrong_parent'
        ELSE 'no_previous'
    END AS link,
    (epoch(child.datetime) - epoch(parent.datetime))::BIGINT AS seconds_since_parent,
    count(*) OVER (PARTITION BY child.number) - 1 AS siblings
FROM blocks AS child
LEFT JOIN blocks AS parent ON parent.hash = child.parent_hash AND parent.number = child.number - 1
