WITH {{stored}}
SELECT DISTINCT entity, record_key, block_number AS old_number, number AS new_number,
    stored.datetime AS old_datetime, raw_blocks.datetime AS new_datetime
FROM stored JOIN raw_blocks ON block_hash = hash
WHERE old_number <> new_number OR old_datetime <> new_datetime
