"""Join transaction and receipt streams to determine each transaction's outcome."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from blockmill import scratch
from blockmill.operators.frames import lookup_join, union_all
from blockmill.sinks.table import BucketedTable, BucketSpec
from blockmill.streaming.runner import StreamSettings, start

_BUCKETS = BucketSpec.by_time("datetime", days=7)
_TRANSACTION_COLUMNS = ["hash", "block_number", "datetime"]
_GAS_SCHEMA = "gas_used decimal(20,0), effective_gas_price decimal(20,0)"


def open_outcome_table(spark: SparkSession, path: str) -> BucketedTable:
    schema = f"hash string, block_number bigint, datetime timestamp, outcome string, {_GAS_SCHEMA}"
    return BucketedTable(spark, path, schema, _BUCKETS)


def match_receipts(
    transactions: DataFrame,
    receipts: DataFrame,
    table: BucketedTable,
    settings: StreamSettings,
    tolerance_seconds: int = 3_600,
) -> StreamingQuery:
    """Upsert each transaction's outcome: 'unmatched' at first, then 'succeeded' or 'failed'.

    A stream-stream outer join would delay unmatched rows until the watermark passed, and drop late
    receipts. Instead, both sides are stored in time-bucketed tables, and each micro-batch reads
    only the weekly buckets within the tolerance of its rows. The query itself is stateless.
    """
    schema = f"hash string, datetime timestamp, status boolean, {_GAS_SCHEMA}"
    receipt_history = BucketedTable(
        table.spark, f"{table.path}/_history/receipts", schema, _BUCKETS
    )
    tolerance = f"INTERVAL {tolerance_seconds} SECONDS"

    def process_batch(batch_df: DataFrame, _: str) -> None:
        new_receipts = batch_df.filter("sent IS NULL")
        receipt_history.append_new(new_receipts, ["hash"])
        buckets = _find_buckets_within_tolerance(batch_df, tolerance)
        hashes = batch_df.select("hash").distinct()
        existing = lookup_join(table.read(buckets), hashes, ["hash"], "left_semi")
        affected_txs = (
            union_all([existing, batch_df.filter("sent")])
            .select(_TRANSACTION_COLUMNS)
            .distinct()
        )
        tx_receipts = lookup_join(
            receipt_history.read(buckets), hashes, ["hash"], "left_semi"
        )
        updates = scratch.store(
            _compute_outcomes(affected_txs, tx_receipts, tolerance).subtract(existing)
        )
        table.replace(updates.select("hash", "datetime"), updates)

    streams = [
        transactions.selectExpr(*_TRANSACTION_COLUMNS, "true AS sent"),
        receipts.selectExpr(
            "transaction_hash AS hash",
            "datetime",
            "status",
            "gas_used",
            "effective_gas_price",
        ),
    ]
    return start(union_all(streams), process_batch, settings)


def _find_buckets_within_tolerance(df: DataFrame, tolerance: str) -> set[int]:
    bounds = (_BUCKETS.template.format(f"datetime {sign} {tolerance}") for sign in "-+")
    ranges = df.selectExpr(*bounds).distinct().collect()
    return {bucket for first, last in ranges for bucket in range(first, last + 1)}


def _compute_outcomes(
    transactions: DataFrame, receipts: DataFrame, tolerance: str
) -> DataFrame:
    is_matched = (
        f"receipt_time BETWEEN datetime - {tolerance} AND datetime + {tolerance}"
    )
    return lookup_join(
        transactions, receipts.withColumnRenamed("datetime", "receipt_time"), ["hash"]
    ).selectExpr(
        *_TRANSACTION_COLUMNS,
        f"IF({is_matched}, IF(status, 'succeeded', 'failed'), 'unmatched') AS outcome",
        f"IF({is_matched}, gas_used, NULL) AS gas_used",
        f"IF({is_matched}, effective_gas_price, NULL) AS effective_gas_price",
    )
