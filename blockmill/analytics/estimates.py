"""Approximate queries using mergeable sketches, where an exact result would shuffle every row."""

from pyspark.sql import DataFrame

from blockmill.analytics.columns import HAS_CALL_DATA, RECIPIENT, UTC_DAY
from blockmill.operators.frames import summarise
from blockmill.operators.similarity import find_similar_sets

# Standard error of 0.8 percent, using at most 16 KiB per day.
_HLL_BITS = 14
# Rank error below 0.1 percent.
_KLL_SIZE = 4096
# With this many tracked items, the count error is at most _COUNT_ERROR times the total row count.
_MAX_ITEMS_TRACKED = 10_000
_COUNT_ERROR = 3.5 / _MAX_ITEMS_TRACKED
_MERGE_TASKS = 256


def active_addresses(transactions: DataFrame) -> DataFrame:
    """Estimate daily, rolling 7-day and cumulative counts of distinct senders and recipients."""
    addresses = transactions.selectExpr(
        UTC_DAY, "stack(2, from_address, to_address) AS address"
    )
    daily_sketches = summarise(
        addresses.filter("address IS NOT NULL"),
        ["utc_day"],
        sketch=f"hll_sketch_agg(xxhash64(lower(address)), {_HLL_BITS})",
    )

    def estimate_distinct_count(lookback: str) -> str:
        # The window is unpartitioned, but holds only one sketch per day regardless of data volume.
        frame = f"ORDER BY day_number RANGE {lookback} PRECEDING"
        return f"hll_sketch_estimate(hll_union_agg(sketch) OVER ({frame}))"

    return daily_sketches.selectExpr(
        "*", "unix_date(utc_day) AS day_number"
    ).selectExpr(
        "utc_day",
        "hll_sketch_estimate(sketch) AS day_addresses",
        f"{estimate_distinct_count('6')} AS week_addresses",
        f"{estimate_distinct_count('UNBOUNDED')} AS total_addresses",
    )


def gas_price_quantiles(receipts: DataFrame) -> DataFrame:
    """Estimate effective gas price quantiles per day and transaction type, without deduplication."""
    # Offset into the bigint range rather than cast to double, so each quantile is an observed price.
    offset = 2**63
    sketches = summarise(
        receipts.selectExpr(UTC_DAY, "tx_type", "effective_gas_price AS price"),
        ["utc_day", "tx_type"],
        receipts="count(*)",
        min_price="min(price)",
        max_price="max(price)",
        sketch=f"kll_sketch_agg_bigint(bigint(price - {offset}), {_KLL_SIZE})",
    )
    quantiles = (
        f"(kll_sketch_get_quantile_bigint(sketch, {rank}D) + {offset})::decimal(20,0) AS {name}"
        for name, rank in {"p50": 0.5, "p90": 0.9, "p99": 0.99}.items()
    )
    return sketches.selectExpr("* EXCEPT (sketch, max_price)", *quantiles, "max_price")


def heavy_hitter_recipients(
    transactions: DataFrame, min_share: float = 0.005
) -> DataFrame:
    """Return recipients that account for at least `min_share` of the rows with a recipient.

    Counts are approximate, so the result may include addresses just below the threshold.
    """
    recipients = transactions.filter("to_address IS NOT NULL").selectExpr(
        RECIPIENT, f"spark_partition_id() % {_MERGE_TASKS} AS merger"
    )
    # Merge sketches in two stages, so no task receives one from every input split. The second stage
    # groups by a constant key, because Spark's ungrouped merge fails on an empty partition.
    partial_sketches = summarise(
        recipients,
        ["merger"],
        sketch=f"approx_top_k_accumulate(recipient, {_MAX_ITEMS_TRACKED})",
        total="count(*)",
        everything=f"merger div {_MERGE_TASKS}",
    )
    merged_sketch = summarise(
        partial_sketches,
        ["everything"],
        sketch=f"approx_top_k_combine(sketch, {_MAX_ITEMS_TRACKED})",
        total="sum(total)",
    )
    return (
        merged_sketch.selectExpr(
            "total", f"inline(approx_top_k_estimate(sketch, {_MAX_ITEMS_TRACKED}))"
        )
        .filter(f"count >= {min_share - _COUNT_ERROR}D * total")
        .selectExpr("item AS address", "count AS estimated_count")
    )


def contract_caller_similarity(
    transactions: DataFrame, threshold: float = 0.5, min_senders: int = 5
) -> DataFrame:
    """Find contract pairs whose caller sets have a Jaccard similarity of at least `threshold`."""
    calls = transactions.filter(
        f"to_address IS NOT NULL AND {HAS_CALL_DATA}"
    ).selectExpr("lower(to_address) AS set_id", "lower(from_address) AS member")
    pairs = find_similar_sets(calls, threshold, min_senders)
    return pairs.toDF(
        "contract_a", "contract_b", "senders_a", "senders_b", "similarity"
    )
