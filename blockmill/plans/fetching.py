"""Queries for the fetch stage, from run settings to raw RPC responses."""

from pyspark.sql import DataFrame, SparkSession

from blockmill import scratch
from blockmill.functions import quantities
from blockmill.ingest import polls, profiles, responses
from blockmill.sources import rpc, runs
from blockmill.sources.dataset import Dataset
from blockmill.sources.recorded import RecordedCalls


def block_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's requested heights. Runs with invalid settings are reported and skipped."""
    runs_df = Dataset(spark, data_dir).runs
    runs.report_invalid_runs(runs_df, scratch.new_path(spark, "invalid_runs"))
    return runs.run_heights(runs.valid_runs(runs_df))


def build_rpc_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the block and receipts requests for every height requested by a valid run."""
    return rpc.build_requests(
        runs.wanted_heights(runs.valid_runs(Dataset(spark, data_dir).runs))
    )


def rpc_fetch_with_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay every request against the recorded calls, with up to three attempts each."""
    return _fetch(Dataset(spark, data_dir).calls).drop("sent_at")


def rpc_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay each recorded block request and return a block summary or the failure reason."""
    calls = Dataset(spark, data_dir).calls.filter(f"rpc_method = '{rpc.BLOCK_METHOD}'")
    return responses.with_block(_fetch(calls), "body", "last_error").selectExpr(
        *responses.RESPONSE_KEY,
        "tries",
        "block_failure AS failure",
        f"IF(block_failure IS NULL, {quantities.to_signed('block.number')}, NULL) AS number",
        "IF(block_failure IS NULL, block.hash, NULL) AS hash",
        "IF(block_failure IS NULL, array_size(transactions), NULL) AS transactions",
    )


def rpc_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay each recorded receipts request and return the receipt count or the failure reason."""
    calls = Dataset(spark, data_dir).calls.filter(
        f"rpc_method = '{rpc.RECEIPTS_METHOD}'"
    )
    return responses.with_receipts(_fetch(calls), "body", "last_error").selectExpr(
        *responses.RESPONSE_KEY,
        "tries",
        "receipts_failure AS failure",
        "IF(receipts_failure IS NULL, array_size(receipts), NULL) AS receipts",
    )


def pair_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair separately stored block and receipts calls into one response per run and height."""
    return rpc.pair_calls(Dataset(spark, data_dir).calls)


def unwrap_rpc_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each call's outcome as a result, null, node error, malformed body or no response."""
    return responses.classify_calls(Dataset(spark, data_dir).calls)


def rpc_call_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily latency, failures and retries per RPC method."""
    return profiles.call_report(Dataset(spark, data_dir).calls)


def head_poll_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often per day the node's chain head was unavailable, stalled or regressed."""
    return polls.poll_report(Dataset(spark, data_dir).polls)


def head_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each block observed by following the node, with the poll that first observed it."""
    dataset = Dataset(spark, data_dir)
    return polls.get_observed_blocks(dataset.polls, dataset.polled_answers)


def _fetch(calls: DataFrame) -> DataFrame:
    recorded_calls = RecordedCalls(calls)
    output_dir = scratch.new_path(calls.sparkSession, "answers")
    return rpc.fetch_with_retries(recorded_calls.requests, recorded_calls, output_dir)
