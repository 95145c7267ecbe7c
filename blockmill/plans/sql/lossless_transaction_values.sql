WITH {{responses rpc_responses}},
last_values AS MATERIALIZED (
    SELECT item ->> 'hash' AS hash,
        arg_max(item ->> 'value', (run_id, requested_number, list_position)) AS text
    FROM sent_transactions GROUP BY ALL
),
decoded AS (
    SELECT hash, {{u64 text}} AS stored_value,
        CASE WHEN regexp_full_match(text, '(0x)?\+?0*[0-9a-fA-F]{1,64}')
            THEN {{bignum text}}::VARCHAR
        END AS value_wei
    FROM last_values
)
SELECT hash, value_wei, stored_value, value_wei IS DISTINCT FROM stored_value::VARCHAR AS lost
FROM decoded
