WITH active AS (
    SELECT DISTINCT lower(from_address) AS sender,
        date_trunc('week', {{utc_day datetime}})::DATE AS monday
    FROM raw_transactions
),
cohorts AS (
    SELECT sender, min(monday) AS cohort_week,
        count(*) OVER (PARTITION BY min(monday)) AS cohort_size
    FROM active GROUP BY sender
)
SELECT cohort_week, ((monday - cohort_week) // 7)::INTEGER AS weeks_later,
    count(*) AS active_senders,
    cohort_size, count(*) / cohort_size AS retention
FROM active JOIN cohorts USING (sender)
GROUP BY cohort_week, monday, cohort_size
