last_writes AS (
    FROM landing_files QUALIFY write_id = max(write_id) OVER (PARTITION BY file_path)
),
{{writes last_writes}}
