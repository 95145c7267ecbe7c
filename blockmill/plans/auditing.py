"""Audit queries for the warehouse's contents, completeness and consistency."""

from pyspark.sql import DataFrame, SparkSession

from blockmill.entities import BLOCKS, ENTITIES
from blockmill.sources.dataset import Dataset
from blockmill.warehouse import coverage, data_tests, forks, integrity, inventory


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each of the three tables."""
    return inventory.count_rows(Dataset(spark, data_dir).tables)


def table_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each table's stored schema and row count."""
    dataset = Dataset(spark, data_dir)
    stored_tables = {
        entity: spark.read.parquet(dataset.path(entity.table)) for entity in ENTITIES
    }
    return inventory.audit_columns(stored_tables)


def latest_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five latest blocks by height."""
    return inventory.get_highest_blocks(
        Dataset(spark, data_dir).top_of(BLOCKS, inventory.LATEST_ROWS)
    )


def latest_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five latest transactions."""
    return inventory.get_latest_transactions(Dataset(spark, data_dir).transactions)


def latest_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five latest receipts."""
    return inventory.get_latest_receipts(Dataset(spark, data_dir).receipts)


def high_water_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each table's high-water mark for incremental loads and whether it is lagging."""
    return inventory.get_high_water_marks(Dataset(spark, data_dir).tables)


def invocation_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the block height and time ranges that each load wrote to each table."""
    return inventory.summarise_load_history(Dataset(spark, data_dir).tables)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ten not-null data tests."""
    results = data_tests.run_not_null_tests(Dataset(spark, data_dir).tables)
    return results.select("table_name", "column_name", "failures", "passed")


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the four uniqueness data tests."""
    results = data_tests.run_unique_tests(Dataset(spark, data_dir).tables)
    return results.select(
        "table_name", "column_name", "failures", "failing_rows", "passed"
    )


def run_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each run's block range has been loaded into the warehouse."""
    dataset = Dataset(spark, data_dir)
    return coverage.compute_coverage_by_run(dataset.runs, dataset.blocks)


def missing_height_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gaps in the stored chain as height ranges to backfill."""
    return coverage.find_height_gaps(Dataset(spark, data_dir).blocks)


def nonce_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find skipped and reused nonces, which indicate missing and replaced transactions."""
    return coverage.find_nonce_anomalies(Dataset(spark, data_dir).transactions)


def parent_link_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each stored block links to the preceding block."""
    return integrity.check_parent_links(Dataset(spark, data_dir).blocks)


def transaction_receipt_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile transactions with receipts, reporting unmatched or inconsistent records."""
    dataset = Dataset(spark, data_dir)
    return integrity.find_receipt_mismatches(dataset.transactions, dataset.receipts)


def block_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each block's transaction hashes with the stored transactions and receipts."""
    return integrity.reconcile_transaction_hashes(Dataset(spark, data_dir).tables)


def receipt_totals_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each block's gas total and logs bloom against its receipts."""
    dataset = Dataset(spark, data_dir)
    return integrity.check_receipt_totals(dataset.blocks, dataset.receipts)


def canonical_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve forks to identify the canonical blocks and each block's confirmation depth."""
    return forks.resolve_forks(Dataset(spark, data_dir).blocks)
