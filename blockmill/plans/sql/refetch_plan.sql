WITH {{responses rpc_responses}},
open_heights AS (
    SELECT requested_number, count(*) AS attempts, max(run_id) AS run_id,
        requested_number - row_number() OVER (ORDER BY requested_number) AS stretch
    FROM checked GROUP BY requested_number HAVING NOT bool_or(is_accepted)
)
SELECT min(requested_number) AS start_number, count(*) AS height_count,
    sum(attempts)::BIGINT AS failed_attempts, max(run_id) AS last_run_id
FROM open_heights GROUP BY stretch
