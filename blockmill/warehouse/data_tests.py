"""The not-null and uniqueness tests that each entity declares for its table."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from blockmill.operators.frames import summarise, union_all
from blockmill.sinks.warehouse import Warehouse
from blockmill.sources.dataset import Tables

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class DataTestReport:
    """Data test results, one row per test, and the number of failed tests."""

    results: DataFrame
    failed: int


def run_not_null_tests(tables: Tables) -> DataFrame:
    """Count the nulls in each tested column, in one pass per table."""
    results = []
    for entity, table in tables.items():
        null_count_exprs = {
            column: f"count_if({column} IS NULL)" for column in entity.not_null
        }
        counts = summarise(table, [], row_count="count(*)", **null_count_exprs)
        by_column = counts.unpivot(
            "row_count", list(null_count_exprs), "column_name", "failures"
        )
        results.append(by_column.selectExpr(f"'{entity.table}' AS table_name", "*"))
    return union_all(results).selectExpr(
        "*", "'not_null' AS test_name", "failures = 0 AS passed"
    )


def run_unique_tests(tables: Tables) -> DataFrame:
    """Count duplicated non-null values (`failures`) and their rows (`failing_rows`) per column."""
    is_duplicate = "value IS NOT NULL AND copies > 1"
    results = (
        summarise(
            summarise(
                table.selectExpr(f"{column} AS value"), ["value"], copies="count(*)"
            ),
            [],
            row_count="coalesce(sum(copies), 0)",
            failures=f"count_if({is_duplicate})",
            failing_rows=f"coalesce(sum(IF({is_duplicate}, copies, 0)), 0)",
        ).selectExpr(
            f"'{entity.table}' AS table_name", f"'{column}' AS column_name", "*"
        )
        for entity, table in tables.items()
        for column in entity.unique
    )
    return union_all(results).selectExpr(
        "*", "'unique' AS test_name", "failures = 0 AS passed"
    )


def run_data_tests(warehouse: Warehouse, invocation_id: str) -> DataTestReport:
    """Run all tests on the warehouse tables without stopping on failure, and save the results."""
    tables = warehouse.read()
    results = union_all([run_not_null_tests(tables), run_unique_tests(tables)]).select(
        "table_name", "column_name", "test_name", "row_count", "failures", "passed"
    )
    warehouse.test_results.write(invocation_id, results)
    saved_results = warehouse.test_results.read_entry(invocation_id)
    failed_count = saved_results.filter("NOT passed").count()
    if failed_count:
        logger.warning(
            "%d data tests failed; see %s", failed_count, warehouse.test_results.path
        )
    return DataTestReport(saved_results, failed_count)
