WITH RECURSIVE {{fork_choice}},
{{stored}}
SELECT DISTINCT entity, record_key, block_number, block_hash, hash AS canonical_hash
FROM stored JOIN choice ON canonical AND number = block_number
WHERE block_hash NOT IN (SELECT hash FROM choice WHERE canonical)
