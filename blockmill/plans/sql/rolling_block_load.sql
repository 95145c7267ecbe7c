WITH {{distinct_tables}}
SELECT hash, number, count(*) OVER recent AS window_blocks,
    avg(len(transaction_hashes)) OVER recent AS mean_transactions,
    (sum(gas_used) OVER recent)::DOUBLE / nullif(sum(gas_limit) OVER recent, 0)::DOUBLE
        AS gas_ratio,
    avg(base_fee_per_gas::DOUBLE) OVER recent AS mean_base_fee,
    (epoch(max(datetime) OVER recent) - epoch(min(datetime) OVER recent))::BIGINT AS span_seconds
FROM blocks
WINDOW recent AS (ORDER BY number RANGE BETWEEN 19 PRECEDING AND CURRENT ROW)
