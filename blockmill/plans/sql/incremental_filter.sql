WITH {{files}},
{{stored}}
SELECT file_path, entity, datetime,
    CASE WHEN datetime IS NULL THEN 'no_time' WHEN datetime > mark THEN 'newer'
        WHEN datetime = mark THEN 'tied' ELSE 'older'
    END AS verdict,
    is_stored IS NOT NULL AS key_stored,
    verdict <> 'newer' AND NOT key_stored AS lost
FROM readable
JOIN marks USING (entity)
LEFT JOIN (SELECT DISTINCT entity, record_key, true AS is_stored FROM stored)
    USING (entity, record_key)
