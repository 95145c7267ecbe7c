"""Helpers for running streaming queries with `foreachBatch`."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from blockmill import scratch

# By default, Spark ignores files over a week older than the newest one, which can skip backfills.
_MAX_FILE_AGE = "3650000d"


@dataclass(frozen=True)
class StreamSettings:
    """Checkpoint location and trigger interval for a streaming query.

    Without an `interval` such as "10 seconds", the query processes all available data and stops.
    """

    checkpoint: str
    interval: str | None = None


def start(
    stream: DataFrame,
    handler: Callable[[DataFrame, str], None],
    settings: StreamSettings,
) -> StreamingQuery:
    """Start a query that calls `handler` with each micro-batch and an id that is stable on replay.

    Each batch is materialised first, so the handler can read it repeatedly in the caller's session.
    """
    spark = stream.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        with scratch.scope(spark):
            handler(scratch.store(batch_df, reader=spark), f"{query_id}-{batch_id}")

    trigger = (
        {"processingTime": settings.interval}
        if settings.interval
        else {"availableNow": True}
    )
    writer = stream.writeStream.foreachBatch(process_batch).trigger(**trigger)
    return writer.option("checkpointLocation", settings.checkpoint).start()


def watch_parquet(
    spark: SparkSession, folder: str, schema: str, **options: object
) -> DataFrame:
    """Stream Parquet files as they appear in a folder, regardless of modification time."""
    return (
        spark.readStream.schema(schema)
        .options(maxFileAge=_MAX_FILE_AGE, **options)
        .parquet(folder)
    )


def create_tick_stream(spark: SparkSession) -> DataFrame:
    """Create a stream that emits one row per trigger, for jobs that poll for their own input."""
    return spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
