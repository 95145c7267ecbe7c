"""Chain analytics: fees, congestion and daily totals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockmill.analytics.columns import FEE, SENDER, UTC_DAY
from blockmill.entities import BLOCKS, RECEIPTS, TRANSACTIONS
from blockmill.functions import amounts, times
from blockmill.operators.frames import deduplicate_by_key, lookup_join, summarise
from blockmill.operators.ordered import exact_percentiles
from blockmill.sources.dataset import Tables

# Rolling windows are partitioned into buckets of this many heights. Each bucket also includes
# the trailing rows of the previous one, so windows that cross a boundary are complete.
_HEIGHT_BUCKET_SIZE = 2**16


def join_receipts(transactions: DataFrame, receipts: DataFrame, how: str) -> DataFrame:
    """Join deduplicated transactions and receipts on transaction hash and `receipt_block`.

    Block hashes are compared with a non-equi condition to keep them out of the join key. Both sides
    can then reuse their partitioning by transaction hash from deduplication, avoiding a shuffle.
    """
    join_condition = F.expr(
        "hash = transaction_hash AND array_contains(array(block_hash), receipt_block)"
    )
    return transactions.join(receipts, join_condition, how)


def enrich_transactions(tables: Tables) -> DataFrame:
    """Enrich each transaction with its receipt fields, block miner and exact fee, burn and tip."""
    transactions = deduplicate_by_key(
        tables[TRANSACTIONS],
        "hash",
        "block_hash",
        "block_number",
        "transaction_index",
        "datetime",
        "lower(from_address) AS from_address",
        "lower(to_address) AS to_address",
        "value",
    )
    receipts = deduplicate_by_key(
        tables[RECEIPTS],
        "transaction_hash",
        "block_hash AS receipt_block",
        "status",
        "gas_used",
        "effective_gas_price",
        "lower(contract_address) AS contract_address",
        "array_size(logs) AS log_count",
    )
    blocks = deduplicate_by_key(
        tables[BLOCKS], "hash", "lower(miner) AS miner", "base_fee_per_gas"
    ).withColumnRenamed("hash", "block_hash")
    return lookup_join(
        join_receipts(transactions, receipts, "left"), blocks, ["block_hash"]
    ).selectExpr(
        *(column for column in transactions.columns if column != "block_hash"),
        "status",
        "gas_used",
        "contract_address",
        "log_count",
        "miner",
        FEE,
        f"{amounts.product('gas_used', 'base_fee_per_gas')} AS burnt_wei",
        f"{amounts.product('gas_used', 'effective_gas_price - base_fee_per_gas')} AS tip_wei",
    )


def daily_totals(tables: Tables) -> DataFrame:
    """Aggregate blocks, transactions, senders, value, failures and fees by each row's UTC day."""
    is_empty = "array_size(transaction_hashes) = 0 AS empty"
    daily_blocks = summarise(
        deduplicate_by_key(tables[BLOCKS], "hash", UTC_DAY, is_empty),
        ["utc_day"],
        blocks="count(*)",
        empty_blocks="count_if(empty)",
    )
    daily_transactions = summarise(
        deduplicate_by_key(tables[TRANSACTIONS], "hash", UTC_DAY, SENDER, "value"),
        ["utc_day"],
        transactions="count(*)",
        senders="count(DISTINCT sender)",
        value_wei=amounts.total("value"),
    )
    receipt_columns = (
        "status",
        "contract_address IS NOT NULL AS creates",
        "gas_used",
        FEE,
    )
    daily_receipts = summarise(
        deduplicate_by_key(
            tables[RECEIPTS], "transaction_hash", UTC_DAY, *receipt_columns
        ),
        ["utc_day"],
        receipts="count(*)",
        failed="count_if(NOT status)",
        contracts_created="count_if(status AND creates)",
        gas_used=amounts.total("gas_used"),
        fee_wei=amounts.sum_or_null("fee_wei"),
    )
    daily_metrics = daily_blocks.join(daily_transactions, "utc_day", "full").join(
        daily_receipts, "utc_day", "full"
    )
    zero_fill_columns = [
        name
        for name in daily_metrics.columns
        if name not in ("utc_day", "receipts", "fee_wei")
    ]
    return daily_metrics.selectExpr(
        "utc_day",
        *(f"coalesce({name}, 0) AS {name}" for name in zero_fill_columns),
        "IF(receipts IS NULL, 0, fee_wei) AS fee_wei",
    )


def tip_percentiles(blocks: DataFrame, receipts: DataFrame) -> DataFrame:
    """Compute each block's 10th, 50th and 90th percentile tip per gas, weighted by gas used."""
    receipts_with_gas = deduplicate_by_key(
        receipts.filter("gas_used > 0"),
        "transaction_hash",
        "block_hash AS hash",
        "effective_gas_price AS price",
        "gas_used",
    )
    price_histogram = summarise(
        receipts_with_gas,
        ["hash", "price"],
        paid="count(*)",
        gas=amounts.total("gas_used"),
    )
    percentiles = {"tip_p10": 10, "tip_p50": 50, "tip_p90": 90}
    # The base fee is constant per block, so subtract it after computing the price percentiles.
    price_percentiles = exact_percentiles(
        price_histogram, ["hash"], "price", "gas", percentiles, receipts="sum(paid)"
    )
    base_fees = blocks.filter("base_fee_per_gas IS NOT NULL")
    base_fees = deduplicate_by_key(base_fees, "hash", "number", "base_fee_per_gas")
    return base_fees.join(price_percentiles, "hash").selectExpr(
        *base_fees.columns,
        "receipts",
        *(
            f"CAST({name} - base_fee_per_gas AS {amounts.AMOUNT}) AS {name}"
            for name in percentiles
        ),
    )


def rolling_congestion(blocks: DataFrame, window_heights: int = 20) -> DataFrame:
    """Compute congestion metrics per block over all blocks in the last `window_heights` heights."""
    deduped_blocks = deduplicate_by_key(
        blocks,
        "hash",
        "number",
        "datetime",
        "gas_used",
        "gas_limit",
        "base_fee_per_gas",
        "array_size(transaction_hashes) AS transactions",
    )
    additive_metrics = {
        "blocks": "count(*)",
        "transactions": "sum(transactions)",
        "gas_used": amounts.total("gas_used"),
        "gas_limit": amounts.total("gas_limit"),
        "base_fees": amounts.total("base_fee_per_gas"),
        "priced_blocks": "count(base_fee_per_gas)",
    }
    height_totals = summarise(
        deduped_blocks,
        ["number"],
        earliest="min(datetime)",
        latest="max(datetime)",
        **additive_metrics,
    )
    lookback = window_heights - 1
    primary_bucket = f"number div {_HEIGHT_BUCKET_SIZE}"
    buckets = f"sequence({primary_bucket}, {primary_bucket} + (number % {_HEIGHT_BUCKET_SIZE} + {lookback}) div {_HEIGHT_BUCKET_SIZE})"
    window = f"OVER (PARTITION BY band ORDER BY number RANGE {lookback} PRECEDING)"
    rolling_metrics = (
        height_totals.selectExpr("*", f"explode({buckets}) AS band")
        .selectExpr(
            "number",
            "band",
            f"min(earliest) {window} AS earliest",
            f"max(latest) {window} AS latest",
            *(f"sum({name}) {window} AS {name}" for name in additive_metrics),
        )
        .filter(f"band = {primary_bucket}")
        .selectExpr(
            "number",
            "blocks AS window_blocks",
            "transactions / blocks AS mean_transactions",
            "try_divide(double(gas_used), double(gas_limit)) AS gas_ratio",
            "try_divide(double(base_fees), priced_blocks) AS mean_base_fee",
            f"{times.seconds_between('earliest', 'latest')} AS span_seconds",
        )
    )
    return lookup_join(
        deduped_blocks.select("hash", "number"), rolling_metrics, ["number"]
    )


def daily_top_gas_consumers(receipts: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's `top_n` recipients by gas used, with their share of the daily total."""
    calls = deduplicate_by_key(
        receipts.filter("to_address IS NOT NULL"),
        "transaction_hash",
        UTC_DAY,
        "lower(to_address) AS address",
        "status",
        "gas_used",
    )
    # Compute the daily total as an extra group with a null address, to scan receipts only once.
    rollup_rows = calls.selectExpr(
        "* EXCEPT (address)", "stack(2, address, NULL) AS address"
    )
    daily_usage = summarise(
        rollup_rows,
        ["utc_day", "address"],
        calls="count(*)",
        failed="count_if(NOT status)",
        gas_used=amounts.total("gas_used"),
    )
    # Spark also applies the rank filter map-side, so only each partition's top rows are shuffled.
    rank_window = (
        "OVER (PARTITION BY utc_day ORDER BY gas_used DESC, address NULLS FIRST)"
    )
    return (
        daily_usage.selectExpr("*", f"row_number() {rank_window} AS place")
        .filter(f"place <= {top_n + 1}")
        .selectExpr(
            "utc_day",
            "place - 1 AS gas_rank",
            "address",
            "calls",
            "failed",
            "gas_used",
            f"try_divide(double(gas_used), double(first(gas_used) {rank_window})) AS gas_share",
        )
        .filter("gas_rank > 0")
    )
