WITH calls AS (
    SELECT *, call_error IS NOT NULL OR call_body IS NULL AS failed,
        call_id > min(call_id) OVER (PARTITION BY run_id, requested_number, rpc_method) AS is_retry
    FROM rpc_calls
),
days AS (
    SELECT {{utc_day sent_at}} AS utc_day, rpc_method, count(*) AS calls,
        count(*) FILTER (failed) AS failures,
        count(*) FILTER (is_retry) AS retries,
        coalesce(sum(strlen(call_body)), 0)::BIGINT AS body_bytes,
        list(elapsed_ms ORDER BY elapsed_ms) FILTER (NOT failed AND elapsed_ms IS NOT NULL)
            AS latencies
    FROM calls GROUP BY ALL
)
SELECT * EXCLUDE (latencies),
    latencies[(len(latencies) * 50 + 99) // 100] AS p50_ms,
    latencies[(len(latencies) * 95 + 99) // 100] AS p95_ms,
    latencies[-1] AS max_ms
FROM days
