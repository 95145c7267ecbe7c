WITH {{runs}},
covered AS (
    SELECT run_id, start_number, height_count AS requested, count(number) AS stored_heights,
        height_count - count(number) AS missing_heights,
        min(requested_number) FILTER (number IS NULL) AS first_missing
    FROM valid_runs
    LEFT JOIN run_heights USING (run_id)
    LEFT JOIN (SELECT DISTINCT number FROM raw_blocks) ON number = requested_number
    GROUP BY run_id, start_number, height_count
)
SELECT run_id, requested IS NOT NULL AS is_valid, start_number, requested, stored_heights,
    missing_heights, first_missing
FROM ingest_runs LEFT JOIN covered USING (run_id)
