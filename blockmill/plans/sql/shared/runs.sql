-- Each run with its decoded settings, and each height of the valid ones.
settings AS (
    SELECT run_id,
        try_cast(regexp_extract(coalesce(start_setting, '1'), '^\+?([0-9]+)$', 1)
            AS UBIGINT)::HUGEINT AS start_number,
        try_cast(regexp_extract(coalesce(count_setting, '1'), '^\+?([0-9]+)$', 1)
            AS UBIGINT)::HUGEINT AS height_count
    FROM ingest_runs
),
valid_runs AS (
    SELECT run_id, start_number::BIGINT AS start_number, height_count::BIGINT AS height_count
    FROM settings
    WHERE start_number + height_count < (1::HUGEINT << 63)
),
run_heights AS (
    SELECT run_id, unnest(range(start_number, start_number + height_count)) AS requested_number
    FROM valid_runs
)
