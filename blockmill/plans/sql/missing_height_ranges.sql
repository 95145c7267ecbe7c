WITH heights AS (
    SELECT number, min(datetime) AS earliest, max(datetime) AS latest FROM raw_blocks
    GROUP BY number
)
SELECT lag(number) OVER chain + 1 AS first_missing, number - 1 AS last_missing,
    number - lag(number) OVER chain - 1 AS height_count,
    lag(latest) OVER chain AS time_before, earliest AS time_after
FROM heights
WINDOW chain AS (ORDER BY number)
QUALIFY height_count > 0
