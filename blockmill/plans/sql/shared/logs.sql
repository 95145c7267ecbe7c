-- Every log of the distinct receipts, and the transfer logs of the successful ones.
log_texts AS (
    SELECT transaction_hash, block_number, transaction_index, datetime, status,
        unnest(logs) AS text, (generate_subscripts(logs, 1) - 1)::INTEGER AS log_position
    FROM (SELECT DISTINCT * FROM raw_receipts)
),
logs AS MATERIALIZED (
    SELECT *, CASE WHEN json_valid(text) THEN text END::JSON AS log FROM log_texts
),
transfers AS MATERIALIZED (
    SELECT *, log ->> '$.topics[*]' AS topics, lower(log ->> '$.address') AS token,
        '0x' || lower(right(topics[2], 40)) AS from_address,
        '0x' || lower(right(topics[3], 40)) AS to_address
    FROM logs
    WHERE status AND json_type(log, '$.address') = 'VARCHAR'
        AND (log -> '$.removed')::VARCHAR IS DISTINCT FROM 'true'
        AND lower(topics[1]) = '0xddf252ad1be2c89b69c2b068fc378daa952ba7f163c4a11628f55a4df523b3ef'
        AND len(list_filter(topics,
            lambda word: regexp_full_match(word, '0x[0-9a-fA-F]{64}'))) = len(topics)
),
fungible AS MATERIALIZED (
    SELECT *, {{bignum log ->> '$.data'}} AS amount
    FROM transfers
    WHERE len(topics) = 3 AND regexp_full_match(log ->> '$.data', '0x[0-9a-fA-F]{64}')
)
