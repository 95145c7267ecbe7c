WITH {{fetched}},
answers AS MATERIALIZED (
    SELECT *, body AS block_body, last_error AS block_error,
        CASE WHEN json_valid(body) THEN body END::JSON AS block_json
    FROM fetched WHERE rpc_method = 'eth_getBlockByNumber'
),
checked AS MATERIALIZED (SELECT *, {{block_fault}} AS failure FROM answers)
SELECT run_id, requested_number, tries, failure,
    CASE WHEN failure IS NULL THEN {{u64 block_json ->> '$.result.number'}} END::BIGINT AS number,
    CASE WHEN failure IS NULL THEN block_json ->> '$.result.hash' END AS hash,
    CASE WHEN failure IS NULL THEN json_array_length(block_json,
        '$.result.transactions') END::INTEGER
        AS transactions
FROM checked
