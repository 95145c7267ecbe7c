WITH {{distinct_tables}}
SELECT date_trunc('hour', datetime AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start,
    count(*) AS transactions, count(*) FILTER (to_address IS NULL) AS creations,
    count(DISTINCT lower(from_address)) AS senders, sum(value) AS value_wei,
    max(gas_price) AS max_gas_price
FROM transactions GROUP BY hour_start
