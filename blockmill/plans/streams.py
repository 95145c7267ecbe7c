"""Queries that replay stored tables through a streaming job and return its final output table."""

from pyspark.sql import DataFrame, SparkSession

from blockmill import scratch
from blockmill.entities import ARRIVAL_ORDER_COLUMN
from blockmill.ingest.polls import get_observed_responses
from blockmill.operators.frames import union_all
from blockmill.sinks.table import RECORD_CODEC
from blockmill.sinks.warehouse import Warehouse
from blockmill.sources.dataset import Dataset
from blockmill.streaming import loading, outcomes
from blockmill.streaming.bursts import BurstTracker
from blockmill.streaming.follower import ChainFollower, get_chain_state
from blockmill.streaming.hours import HourlyTotals
from blockmill.streaming.reorgs import ReorgMonitor
from blockmill.streaming.replay import ReplayedDataset, replay_in_order
from blockmill.streaming.runner import StreamSettings


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream responses into empty tables and list each record with its run ID."""
    warehouse = Warehouse(spark, scratch.new_path(spark, "warehouse"))
    response_stream = ReplayedDataset(spark, data_dir).responses
    loading.ingest_responses(
        response_stream, warehouse, _create_stream_settings(spark)
    ).awaitTermination()
    return _list_records(warehouse, "run_id")


def stream_landing_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream landing file writes into empty tables and list each record with its write ID."""
    warehouse = Warehouse(spark, scratch.new_path(spark, "warehouse"))
    file_write_stream = ReplayedDataset(spark, data_dir).file_writes
    loading.load_file_writes(
        file_write_stream, warehouse, _create_stream_settings(spark)
    ).awaitTermination()
    return _list_records(warehouse, "write_id").select(
        "entity", "record_key", "write_id", "block_number", "block_hash", "datetime"
    )


def follow_chain_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay recorded responses into a copy of the tables; list stored and rolled-back blocks."""
    dataset = Dataset(spark, data_dir)
    return _run_follower(dataset, dataset.responses)


def follow_polled_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the polled heads into a copy of the tables; list stored and rolled-back blocks."""
    dataset = Dataset(spark, data_dir)
    # Materialise the response join, or the replay would recompute it for every micro-batch.
    observed_df = scratch.store(
        get_observed_responses(dataset.polls, dataset.polled_answers),
        compression=RECORD_CODEC,
    )
    return _run_follower(dataset, observed_df)


def stream_hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain hourly transaction totals from a stream with duplicate and late-arriving rows."""
    totals = HourlyTotals(spark, scratch.new_path(spark, "hours"))
    transaction_stream = ReplayedDataset(spark, data_dir).transactions
    totals.start(transaction_stream, _create_stream_settings(spark)).awaitTermination()
    return totals.hours.read()


def stream_receipt_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the transaction and receipt streams, flagging transactions that remain unmatched."""
    outcome_table = outcomes.open_outcome_table(
        spark, scratch.new_path(spark, "outcomes")
    )
    dataset = ReplayedDataset(spark, data_dir)
    query = outcomes.match_receipts(
        dataset.transactions,
        dataset.receipts,
        outcome_table,
        _create_stream_settings(spark),
    )
    query.awaitTermination()
    return outcome_table.read()


def stream_reorg_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit a reorg alert for each refetched height that returned a different block."""
    monitor = ReorgMonitor(spark, scratch.new_path(spark, "reorgs"))
    monitor.start(
        ReplayedDataset(spark, data_dir).responses, _create_stream_settings(spark)
    ).awaitTermination()
    return monitor.alerts.read()


def stream_sender_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each sender's streamed transactions into bursts to detect bots and spam."""
    tracker = BurstTracker(spark, scratch.new_path(spark, "bursts"))
    transaction_stream = ReplayedDataset(spark, data_dir).transactions
    tracker.start(transaction_stream, _create_stream_settings(spark)).awaitTermination()
    return tracker.bursts.read()


def _run_follower(data: Dataset, responses: DataFrame) -> DataFrame:
    spark = data.spark
    warehouse = Warehouse(spark, scratch.new_path(spark, "warehouse")).copy_from(
        data.tables
    )
    response_stream = replay_in_order(responses, "run_id")
    ChainFollower(warehouse).follow_responses(
        response_stream, _create_stream_settings(spark)
    ).awaitTermination()
    return get_chain_state(warehouse)


def _create_stream_settings(spark: SparkSession) -> StreamSettings:
    return StreamSettings(scratch.new_path(spark, "checkpoint"))


def _list_records(warehouse: Warehouse, source_id_column: str) -> DataFrame:
    return union_all(
        table_df.selectExpr(
            *entity.identity,
            "datetime",
            f"{ARRIVAL_ORDER_COLUMN}[0] AS {source_id_column}",
        )
        for entity, table_df in warehouse.read().items()
    )
