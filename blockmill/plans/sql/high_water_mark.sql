WITH {{stored}}
SELECT 'raw_' || entity AS table_name, mark, count(*) FILTER (datetime = mark) AS rows_at_mark,
    max(block_number) AS highest_number,
    (epoch(max(mark) OVER ()) - epoch(mark))::BIGINT AS lag_seconds
FROM marks LEFT JOIN stored USING (entity)
GROUP BY entity, mark
