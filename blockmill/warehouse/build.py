"""Full warehouse builds from landed files or RPC responses, followed by data tests."""

from pyspark.sql import DataFrame

from blockmill.ingest import indexer
from blockmill.ingest.responses import DEFAULT_RULES, DecodeRules
from blockmill.sinks.landing import Landing
from blockmill.sinks.warehouse import Warehouse
from blockmill.warehouse import load
from blockmill.warehouse.data_tests import DataTestReport, run_data_tests


def build_from_files(
    files: DataFrame, warehouse: Warehouse, invocation_id: str
) -> DataTestReport:
    """Rebuild the three tables under one invocation id, then run the data tests."""
    load.rebuild(files, warehouse, invocation_id)
    return run_data_tests(warehouse, invocation_id)


def build_from_responses(
    raw_responses: DataFrame,
    landing: Landing,
    warehouse: Warehouse,
    invocation_id: str,
    rules: DecodeRules = DEFAULT_RULES,
) -> DataTestReport:
    """Land the responses, then rebuild and test the warehouse from the whole landing folder."""
    indexer.land_responses(raw_responses, landing, invocation_id, rules=rules)
    return build_from_files(landing.files(), warehouse, invocation_id)
