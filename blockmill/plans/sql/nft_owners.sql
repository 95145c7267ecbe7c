WITH {{logs}}
SELECT token, lower(topics[4]) AS token_id, to_address AS holder, block_number AS acquired_block,
    datetime AS acquired_at, count(*) OVER history AS moves,
    bool_or(from_address = '0x' || repeat('0', 40)) OVER history AS minted
FROM transfers
WHERE len(topics) = 4
WINDOW history AS (PARTITION BY token, lower(topics[4]))
QUALIFY holder <> '0x' || repeat('0', 40) AND moves = row_number()
    OVER (history ORDER BY block_number, transaction_index, transaction_hash, log_position)
