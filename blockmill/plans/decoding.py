"""Queries for each step of RPC response validation and decoding."""

from pyspark.sql import DataFrame, SparkSession

from blockmill import scratch
from blockmill.entities import BLOCKS, RECEIPTS, TRANSACTIONS, Entity
from blockmill.functions import quantities
from blockmill.ingest import profiles, records, reports, responses
from blockmill.ingest.responses import IS_ACCEPTED, RESPONSE_KEY, deduplicate_responses
from blockmill.operators.frames import summarise
from blockmill.sinks.landing import Landing
from blockmill.sources.dataset import Dataset

_RECORD_KEY = [*RESPONSE_KEY, "list_position"]


def complete_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the block hash and record counts of responses where both RPC calls succeeded."""
    return deduplicate_responses(
        _read_parsed_responses(spark, data_dir).filter(IS_ACCEPTED),
        "block.hash AS block_hash",
        "array_size(transactions) AS transactions",
        "array_size(receipts) AS receipts",
    )


def rejected_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejected heights with the failed call and reason, and persist their raw responses."""
    return _store_rejects(spark, data_dir).select(*RESPONSE_KEY, "stage", "reason")


def rejected_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the field-level validation errors stored with each rejected height."""
    return _store_rejects(spark, data_dir).selectExpr(*RESPONSE_KEY, "inline(faults)")


def parse_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accepted block headers with table column names and undecoded values."""
    return _extract_raw_records(_read_parsed_responses(spark, data_dir), BLOCKS).drop(
        "list_position"
    )


def unnest_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode accepted blocks into one row per transaction, without decoding values."""
    return _extract_raw_records(_read_parsed_responses(spark, data_dir), TRANSACTIONS)


def unnest_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode accepted blocks into one row per receipt, without decoding values."""
    return _extract_raw_records(_read_parsed_responses(spark, data_dir), RECEIPTS)


def block_transaction_hashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each accepted block with its ordered list of transaction hashes."""
    blocks_df = records.decode_records(_read_parsed_responses(spark, data_dir), BLOCKS)
    return deduplicate_responses(blocks_df, "hash", "transaction_hashes")


def logs_to_json_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each log of the accepted receipts in its storage format: compact, key-sorted JSON."""
    return _extract_raw_records(
        _read_parsed_responses(spark, data_dir), RECEIPTS
    ).selectExpr(
        *_RECORD_KEY, "transaction_hash", "posexplode(logs) AS (log_position, log_text)"
    )


def typed_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the numbers and timestamps of accepted blocks, before landing deduplicates by key."""
    blocks_df = records.decode_records(_read_parsed_responses(spark, data_dir), BLOCKS)
    return deduplicate_responses(blocks_df, *BLOCKS.columns)


def typed_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accepted transactions with decoded numbers and their block timestamp."""
    return _read_records_with_block_time(
        spark, data_dir, TRANSACTIONS, TRANSACTIONS.columns
    )


def typed_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accepted receipts with decoded numbers and status, and their block timestamp."""
    return _read_records_with_block_time(spark, data_dir, RECEIPTS, RECEIPTS.columns)


def transaction_block_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's assigned timestamp and whether its block is in the same run."""
    return _read_records_with_block_time(
        spark, data_dir, TRANSACTIONS, _time_columns(TRANSACTIONS)
    )


def receipt_block_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each receipt's assigned timestamp and whether its block is in the same run."""
    return _read_records_with_block_time(
        spark, data_dir, RECEIPTS, _time_columns(RECEIPTS)
    )


def fallback_time_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records given their run's first block timestamp because their block is outside it."""
    return reports.fallback_times(_read_parsed_responses(spark, data_dir))


def decode_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each hex field: its totals and how many values the 64-bit decoder coerces to 0."""
    return profiles.profile_quantities(_read_parsed_responses(spark, data_dir))


def decode_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw status value with its decoded success flag and receipt count."""
    statuses_df = deduplicate_responses(
        _read_parsed_responses(spark, data_dir).filter(IS_ACCEPTED),
        "receipts.status AS texts",
    )
    return summarise(
        statuses_df.selectExpr("explode(texts) AS status_text"),
        ["status_text"],
        status=quantities.to_boolean("status_text"),
        receipts="count(*)",
    )


def decode_block_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each accepted block's raw timestamp and its decoded UTC value."""
    return deduplicate_responses(
        _read_parsed_responses(spark, data_dir).filter(IS_ACCEPTED),
        "block.timestamp AS timestamp_text",
        f"{quantities.to_timestamp('block.timestamp')} AS datetime",
    )


def lossless_transaction_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's full 256-bit value and whether it is lost in 64-bit storage."""
    return reports.full_values(_read_parsed_responses(spark, data_dir))


def wire_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the fields and JSON types in node responses with the declared schema."""
    return profiles.profile_schema(Dataset(spark, data_dir).responses)


def ingest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each run's processed blocks, transactions and receipts, and rejected heights."""
    return reports.run_summary(_read_parsed_responses(spark, data_dir))


def reconcile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw, decoded and landed record counts to verify that decoding drops no records."""
    return reports.count_reconciliation(_read_parsed_responses(spark, data_dir))


def refetch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return START and COUNT for backfill runs covering exactly the heights that never loaded."""
    return reports.refetch_ranges(_read_parsed_responses(spark, data_dir))


def _read_parsed_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return responses.parse_responses(Dataset(spark, data_dir).responses)


def _store_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    journal = Landing(spark, scratch.new_path(spark, "landing")).rejects
    journal.write("report", responses.rejects(_read_parsed_responses(spark, data_dir)))
    return journal.read()


def _extract_raw_records(parsed_df: DataFrame, entity: Entity) -> DataFrame:
    return records.extract_text_records(parsed_df, entity).dropDuplicates(_RECORD_KEY)


def _time_columns(entity: Entity) -> list[str]:
    return [
        entity.key,
        "block_number",
        "datetime",
        "fallback_number IS NULL AS block_in_run",
    ]


def _read_records_with_block_time(
    spark: SparkSession, data_dir: str, entity: Entity, columns: list[str]
) -> DataFrame:
    accepted_df = scratch.store(
        _read_parsed_responses(spark, data_dir).filter(IS_ACCEPTED)
    )
    decoded_df = records.decode_records_with_timestamps(
        accepted_df, entity, scratch.store(records.get_timestamp_overrides(accepted_df))
    )
    return decoded_df.selectExpr(*_RECORD_KEY, *columns).dropDuplicates(_RECORD_KEY)
