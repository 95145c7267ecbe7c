"""Replay stored tables as streams, to run historical data through the streaming jobs."""

import math
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from blockmill import scratch
from blockmill.sinks.table import RECORD_CODEC
from blockmill.sources.dataset import Dataset
from blockmill.streaming.runner import watch_parquet

DEFAULT_BATCHES = 3

# Small row groups let Spark split a micro-batch across all tasks even if it has only a few files.
_ROW_GROUP_BYTES = 4 * 2**20


class ReplayedDataset(Dataset):
    """A `Dataset` that streams each table in about `num_batches` micro-batches, in any order."""

    def __init__(
        self, spark: SparkSession, folder: str, num_batches: int = DEFAULT_BATCHES
    ):
        super().__init__(spark, folder)
        self.batches = num_batches

    def _read(self, table: str, schema: str) -> DataFrame:
        df = super()._read(table, schema)
        folder = self.path(table)
        # A micro-batch is a set of files, so only tables with too few files need to be copied.
        if len(df.inputFiles()) < max(self.batches, 2):
            folder = scratch.new_path(self.spark, table)
            rows_per_file = math.ceil(df.count() / self.batches)
            writer = df.write.option("parquet.block.size", _ROW_GROUP_BYTES)
            writer.option("maxRecordsPerFile", rows_per_file).parquet(folder)
        return _stream_folder(self.spark, folder, schema, self.batches)


def replay_in_order(
    df: DataFrame, order_col: str, num_batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Stream rows in consecutive ranges of the integer column `order_col`."""
    low, high = df.selectExpr(
        f"coalesce(min({order_col}), 0)", f"coalesce(max({order_col}), 0)"
    ).first()
    folder = scratch.new_path(df.sparkSession, "replay")
    bounds = [low + (high + 1 - low) * i // num_batches for i in range(num_batches + 1)]
    # The file source processes files in the order they were written.
    for start, end in pairwise(bounds):
        batch_df = df.filter(f"{order_col} BETWEEN {start} AND {end - 1}")
        batch_df.write.mode("append").parquet(folder, compression=RECORD_CODEC)
    return _stream_folder(df.sparkSession, folder, df.schema.toDDL(), num_batches)


def _stream_folder(
    spark: SparkSession, folder: str, schema: str, num_batches: int
) -> DataFrame:
    num_files = len(spark.read.schema(schema).parquet(folder).inputFiles())
    # Size batches evenly, but shrink them if the files would run out before the last batch.
    files_per_batch = math.ceil(num_files / num_batches)
    if files_per_batch * (num_batches - 1) >= num_files:
        files_per_batch = max(files_per_batch - 1, 1)
    return watch_parquet(spark, folder, schema, maxFilesPerTrigger=files_per_batch)
