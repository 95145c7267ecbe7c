WITH {{heads}},
steps AS (
    SELECT *, head - lag(head IGNORE NULLS) OVER (ORDER BY poll_id) AS step,
        date_diff('second', lag(polled_at) OVER (ORDER BY poll_id), polled_at) AS pause
    FROM heads
)
SELECT {{utc_day polled_at}} AS utc_day, count(*) AS polls,
    count(*) FILTER (head IS NULL) AS failures,
    count(*) FILTER (step = 0) AS stalls,
    count(*) FILTER (step < 0) AS setbacks,
    greatest(-min(step), 0) AS deepest_setback,
    max(head) AS highest_head,
    max(pause) AS longest_pause_seconds
FROM steps GROUP BY ALL
