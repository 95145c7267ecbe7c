WITH {{responses rpc_responses}}
SELECT run_id, requested_number, block ->> 'timestamp' AS timestamp_text,
    {{block_time block ->> 'timestamp'}} AS datetime
FROM accepted
