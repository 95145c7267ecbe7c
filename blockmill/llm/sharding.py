"""Split a dataset into contiguous shards of roughly equal byte size.

Rows are range-partitioned by their sort key. Per-partition totals convert local running sums into
global prefix sums, so each task only processes its own range.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blockmill.llm import tasks

RECORD_OVERHEAD = 16


def record_size(text_col: str = "text", overhead: int = RECORD_OVERHEAD) -> Column:
    """Return the text's UTF-8 byte length (0 if null) plus the record framing overhead."""
    return (
        F.coalesce(F.octet_length(tasks.quoted_col(text_col)), F.lit(0)).cast("long")
        + overhead
    )


def assign_shards(
    df: DataFrame, size: Column, order_by: Sequence[str], num_shards: int
) -> DataFrame:
    """Add `shard`, `slot` (consecutive from 0 within each shard) and a global `byte_offset`.

    Rows are sorted by `order_by` and split into equal byte ranges. Each row is assigned to the
    shard containing its midpoint, so a shard's size differs from the mean by at most the largest
    row. Shards are empty only if there are too few rows or a row exceeds the mean shard size.

    Nulls sort first, and a null or negative size counts as 0. Ties in `order_by` are broken by
    size; rows that still tie get adjacent slots in arbitrary order.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    keyed = df.select(
        F.struct("*").alias("row"),
        F.struct(
            *(
                tasks.quoted_col(name).alias(f"key_{i}")
                for i, name in enumerate(order_by)
            )
        ).alias("key"),
        F.greatest(size.cast("long"), F.lit(0)).alias("size"),
        # A unique row ID lets range partitioning split arbitrarily long runs of tied keys.
        F.monotonically_increasing_id().alias("serial"),
    )
    # Row IDs and sampled range boundaries can change on retry, so materialise both steps.
    range_partitioned = tasks.store(keyed).repartitionByRange("key", "size", "serial")
    partitioned = tasks.store(
        range_partitioned.withColumn("part", F.spark_partition_id())
    )

    partition_window = Window.partitionBy("part").orderBy("key", "size", "serial")
    shard_sql = f"(2 * CAST(byte_offset AS DECIMAL(20)) + size) * {num_shards} DIV greatest(2 * total, 1)"
    sharded = (
        partitioned.join(F.broadcast(_compute_partition_offsets(partitioned)), "part")
        .withColumn(
            "byte_offset",
            F.expr("bytes_before - size") + F.sum("size").over(partition_window),
        )
        .withColumn(
            "position", F.col("rows_before") + F.row_number().over(partition_window)
        )
        .withColumn(
            "shard", F.expr(f"CAST(least({shard_sql}, {num_shards - 1}) AS INT)")
        )
    )
    first_positions = sharded.groupBy("shard").agg(
        F.min("position").alias("first_position")
    )
    row = (
        F.col("row")
        .withField("shard", F.col("shard"))
        .withField("slot", F.expr("position - first_position"))
        .withField("byte_offset", F.col("byte_offset"))
    )
    joined = sharded.join(F.broadcast(first_positions), "shard")
    return joined.select(row.alias("row")).select("row.*")


def _compute_partition_offsets(df: DataFrame) -> DataFrame:
    """Return each partition's starting byte and row offsets, plus the total size in bytes."""
    totals = df.groupBy("part").agg(
        F.sum("size").alias("bytes"), F.count("*").alias("n_rows")
    )
    return totals.selectExpr(
        "part",
        "sum(bytes) OVER (ORDER BY part) - bytes AS bytes_before",
        "sum(n_rows) OVER (ORDER BY part) - n_rows AS rows_before",
        "sum(bytes) OVER () AS total",
    )


def write_shards(df: DataFrame, path: str, file_format: str = "parquet") -> None:
    """Write the output of `assign_shards` to a new directory, partitioned as `shard=N`.

    A large shard is written by multiple tasks. Reading its files in filename order returns its
    rows in slot order.
    """
    ordered = df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").format(file_format).save(path)
