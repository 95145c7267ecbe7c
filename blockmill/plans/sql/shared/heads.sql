-- Each poll with the newest height that it reported, or null.
heads AS (
    SELECT poll_id, polled_at,
        CASE WHEN poll_error IS NULL AND json_type(body, '$.result') = 'VARCHAR' THEN try_cast(
            try_cast(
                '0x' || regexp_extract(body ->> '$.result', '^(?:0x)?\+?0*([0-9a-fA-F]+)$', 1)
                AS UBIGINT
            ) AS BIGINT
        ) END AS head
    FROM (SELECT *, IF(json_valid(poll_body), poll_body, NULL)::JSON AS body FROM head_polls)
)
