"""Queries that read landing files, load them into tables, or export tables as files."""

from pyspark.sql import DataFrame, SparkSession

from blockmill import scratch
from blockmill.entities import (
    ARRIVAL_ORDER_COLUMN,
    BLOCKS,
    ENTITIES,
    INVOCATION_ID_COLUMN,
    RECEIPTS,
    TRANSACTIONS,
    Entity,
)
from blockmill.operators.frames import summarise, union_all
from blockmill.sinks.landing import Landing
from blockmill.sinks.warehouse import Warehouse, with_invocation_id
from blockmill.sources import files
from blockmill.sources.dataset import Dataset
from blockmill.warehouse import build, diff, export, load


def scan_blocks_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan the readable block files using the declared schema."""
    return files.scan_records(_read_current_files(spark, data_dir), BLOCKS).drop(
        ARRIVAL_ORDER_COLUMN
    )


def scan_transactions_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan the readable transaction files using the declared schema."""
    return files.scan_records(_read_current_files(spark, data_dir), TRANSACTIONS).drop(
        ARRIVAL_ORDER_COLUMN
    )


def scan_receipts_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan the readable receipt files using the declared schema, keeping logs as JSON strings."""
    return files.scan_records(_read_current_files(spark, data_dir), RECEIPTS).drop(
        ARRIVAL_ORDER_COLUMN
    )


def landing_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List files that would be skipped, rejected, or loaded without a key, height or timestamp."""
    problems_df = load.find_file_problems(_read_current_files(spark, data_dir))
    return problems_df.select("file_path", "write_id", "run_id", "reason")


def landing_warehouse_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff landing and warehouse, listing records missing from either and mismatched fields."""
    return diff.diff_landed_and_stored(
        _read_current_files(spark, data_dir), Dataset(spark, data_dir).tables
    )


def stamp_invocation(
    spark: SparkSession, data_dir: str, load_id: str = "load-1"
) -> DataFrame:
    """List the records a load would write, with the invocation ID shared by all three tables."""
    parsed_df = scratch.store(files.parse_files(_read_current_files(spark, data_dir)))
    records_df = union_all(
        files.extract_readable_records(parsed_df, entity).selectExpr(*entity.identity)
        for entity in ENTITIES
    )
    return with_invocation_id(records_df, load_id)


def load_raw_blocks(
    spark: SparkSession, data_dir: str, load_id: str = "load-1"
) -> DataFrame:
    """Rebuild the block table from the landing files, sorted by number and hash."""
    return _rebuild_table(spark, data_dir, BLOCKS, load_id)


def load_raw_transactions(
    spark: SparkSession, data_dir: str, load_id: str = "load-1"
) -> DataFrame:
    """Rebuild the transaction table from the landing files, sorted by height and hash."""
    return _rebuild_table(spark, data_dir, TRANSACTIONS, load_id)


def load_raw_receipts(
    spark: SparkSession, data_dir: str, load_id: str = "load-1"
) -> DataFrame:
    """Rebuild the receipt table from the landing files, sorted by height and transaction hash."""
    return _rebuild_table(spark, data_dir, RECEIPTS, load_id)


def build_and_test_warehouse(
    spark: SparkSession, data_dir: str, load_id: str = "load-1"
) -> DataFrame:
    """Rebuild all three tables in one invocation and return the results of the 14 data tests."""
    return build.build_from_files(
        _read_current_files(spark, data_dir), _create_scratch_warehouse(spark), load_id
    ).results


def incremental_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview an incremental load: which files pass the time filter and which would be missed."""
    return load.preview_incremental_load(
        _read_current_files(spark, data_dir), Dataset(spark, data_dir).tables
    )


def incremental_load(
    spark: SparkSession, data_dir: str, load_id: str = "load-2"
) -> DataFrame:
    """Merge files newer than each table's high-water mark into a copy of it, and list its keys."""
    warehouse = _create_scratch_warehouse(spark).copy_from(
        Dataset(spark, data_dir).tables
    )
    load.load_incrementally(_read_current_files(spark, data_dir), warehouse, load_id)
    return _summarise_keys(warehouse)


def upsert_by_key(
    spark: SparkSession, data_dir: str, load_id: str = "load-2"
) -> DataFrame:
    """Upsert landing records, regardless of age, into a copy of the tables and list its keys."""
    warehouse = _create_scratch_warehouse(spark).copy_from(
        Dataset(spark, data_dir).tables
    )
    load.upsert(_read_current_files(spark, data_dir), warehouse, load_id)
    return _summarise_keys(warehouse)


def compact_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact single-record files into buckets of 10,000 heights and summarise each bucket."""
    compacted_landing = Landing(
        spark, scratch.new_path(spark, "packed"), heights_per_bucket=10_000
    )
    export.compact(_read_current_files(spark, data_dir), compacted_landing)
    return export.summarise_packed_files(compacted_landing)


def records_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the tables in the landing format so they can be shared or reloaded."""
    target = Landing(spark, scratch.new_path(spark, "export"))
    return export.export_tables(Dataset(spark, data_dir).tables, target)


def _read_current_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return files.get_latest_files(Dataset(spark, data_dir).file_writes)


def _create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, scratch.new_path(spark, "warehouse"))


def _rebuild_table(
    spark: SparkSession, data_dir: str, entity: Entity, load_id: str
) -> DataFrame:
    warehouse = _create_scratch_warehouse(spark)
    load.rebuild(_read_current_files(spark, data_dir), warehouse, load_id, [entity])
    return warehouse.table(entity).read().drop(ARRIVAL_ORDER_COLUMN)


def _summarise_keys(warehouse: Warehouse) -> DataFrame:
    records_df = union_all(
        table_df.selectExpr(*entity.identity, "datetime", INVOCATION_ID_COLUMN)
        for entity, table_df in warehouse.read().items()
    )
    counts_df = summarise(records_df, records_df.columns, copies="count(*)")
    return counts_df.select("entity", "record_key", "copies", *records_df.columns[2:])
