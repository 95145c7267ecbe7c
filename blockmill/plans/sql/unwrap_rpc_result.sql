WITH opened AS MATERIALIZED (
    SELECT *, CASE WHEN json_valid(call_body) THEN call_body END::JSON AS call_json FROM rpc_calls
)
SELECT call_id,
    CASE {{envelope_fault call}} ELSE 'ok' END AS outcome,
    CASE WHEN outcome = 'ok' THEN
        CASE json_type(call_json, '$.result') WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array'
            ELSE 'scalar' END
    END AS result_type,
    CASE result_type
        WHEN 'object' THEN len(json_keys(call_json, '$.result'))
        WHEN 'array' THEN json_array_length(call_json, '$.result')
    END::BIGINT AS result_size,
    CASE WHEN outcome = 'no_result'
        AND json_type(call_json, '$.error.code') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(call_json ->> '$.error.code' AS BIGINT)
    END AS error_code,
    CASE WHEN outcome = 'no_result' AND json_type(call_json, '$.error.message') = 'VARCHAR'
        THEN call_json ->> '$.error.message'
    END AS error_message
FROM opened
