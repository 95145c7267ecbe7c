-- The outcome of each recorded request after at most three tries.
tried AS (
    SELECT *, call_error IS NOT NULL OR call_body IS NULL AS failed,
        row_number() OVER (PARTITION BY run_id, requested_number, rpc_method ORDER BY call_id)
            AS tries
    FROM rpc_calls
    QUALIFY tries <= 3
),
fetched AS (
    SELECT run_id, requested_number, rpc_method, tries::INTEGER AS tries,
        CASE WHEN NOT failed THEN call_body END AS body,
        CASE WHEN failed THEN coalesce(call_error, 'no body') END AS last_error
    FROM tried
    QUALIFY row_number() OVER (
        PARTITION BY run_id, requested_number, rpc_method
        ORDER BY failed, CASE WHEN failed THEN -tries ELSE tries END) = 1
)
