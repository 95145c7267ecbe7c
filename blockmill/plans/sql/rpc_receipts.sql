WITH {{fetched}},
answers AS MATERIALIZED (
    SELECT *, body AS receipts_body, last_error AS receipts_error,
        CASE WHEN json_valid(body) THEN body END::JSON AS receipts_json
    FROM fetched WHERE rpc_method = 'eth_getBlockReceipts'
),
checked AS MATERIALIZED (SELECT *, {{receipts_fault}} AS failure FROM answers)
SELECT run_id, requested_number, tries, failure,
    CASE WHEN failure IS NULL THEN json_array_length(receipts_json, '$.result') END::INTEGER
        AS receipts
FROM checked
