WITH {{stored}}
SELECT 'raw_' || entity AS table_name, _invocation_id, count(*) AS row_count,
    count(DISTINCT block_number) AS heights,
    min(block_number) AS first_number, max(block_number) AS last_number,
    min(datetime) AS first_time, max(datetime) AS last_time,
    count(*) OVER (PARTITION BY _invocation_id) = 3 AS in_all_tables
FROM stored GROUP BY entity, _invocation_id
