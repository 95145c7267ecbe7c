WITH {{logs}}
SELECT transaction_hash, log_position, block_number, datetime,
    CASE WHEN json_type(log, '$.logIndex') = 'VARCHAR' THEN try_cast(try_cast(
        '0x' || regexp_extract(log ->> '$.logIndex', '^(?:0x)?\+?0*([0-9a-fA-F]+)$', 1) AS UBIGINT)
            AS BIGINT)
    END AS log_index,
    {{lower_string '$.address'}} AS address,
    {{lower_string '$.topics[0]'}} AS topic0,
    {{lower_string '$.topics[1]'}} AS topic1,
    {{lower_string '$.topics[2]'}} AS topic2,
    {{lower_string '$.topics[3]'}} AS topic3,
    {{lower_string '$.data'}} AS log_data,
    (log -> '$.removed')::VARCHAR IS NOT DISTINCT FROM 'true' AS removed
FROM logs
