WITH {{stored}}
SELECT entity, record_key, block_number, count(*) - 1 AS removed
FROM stored GROUP BY ALL HAVING count(*) > 1
