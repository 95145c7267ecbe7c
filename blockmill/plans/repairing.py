"""Queries that preview warehouse repairs by running them on a copy of the tables."""

from pyspark.sql import DataFrame, SparkSession

from blockmill import scratch
from blockmill.entities import RECEIPTS, TRANSACTIONS
from blockmill.sinks.warehouse import Warehouse
from blockmill.sources.dataset import Dataset, Tables
from blockmill.warehouse import repair


def deduplicate_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the tables and return the number of rows removed per key."""
    return repair.remove_duplicates(
        _copy_to_scratch_warehouse(spark, Dataset(spark, data_dir).tables)
    )


def block_time_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fix records whose timestamp or height differs from their block's; list old and new values."""
    dataset = Dataset(spark, data_dir)
    warehouse = _copy_to_scratch_warehouse(
        spark, {TRANSACTIONS: dataset.transactions, RECEIPTS: dataset.receipts}
    )
    return repair.restore_block_times(warehouse, dataset.blocks)


def reorg_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove records orphaned by chain reorgs and list them with the replacement block."""
    return repair.remove_stale_forks(
        _copy_to_scratch_warehouse(spark, Dataset(spark, data_dir).tables)
    )


def _copy_to_scratch_warehouse(spark: SparkSession, tables: Tables) -> Warehouse:
    return Warehouse(spark, scratch.new_path(spark, "warehouse")).copy_from(tables)
