"""Detect height and nonce gaps in the warehouse without enumerating the missing values."""

from pyspark.sql import DataFrame

from blockmill.operators.frames import lookup_join, summarise, union_all
from blockmill.operators.ordered import OrderedGroups, earlier, with_previous
from blockmill.sources.runs import parse_runs


def find_height_gaps(blocks: DataFrame) -> DataFrame:
    """Return each range of missing heights between the lowest and highest stored blocks."""
    heights = summarise(
        blocks, ["number"], earliest="min(datetime)", latest="max(datetime)"
    )
    return (
        with_previous(heights, [], ["number"], "latest")
        .filter("number - previous.number > 1")
        .selectExpr(
            "previous.number + 1 AS first_missing",
            "number - 1 AS last_missing",
            "number - previous.number - 1 AS height_count",
            "previous.latest AS time_before",
            "earliest AS time_after",
        )
    )


def compute_coverage_by_run(runs: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return each run's stored and missing height counts, and its first missing height.

    Only the two endpoints of each range are probed, so long or overlapping runs cost nothing extra.
    """
    endpoints = parse_runs(runs).selectExpr(
        "run_id",
        "is_valid",
        "start_number",
        "height_count AS requested",
        "stack(2, 1, start_number, -1, start_number + height_count) AS (sign, position)",
    )
    coverage = _probe_coverage(endpoints.filter("is_valid").select("position"), blocks)
    return summarise(
        lookup_join(endpoints, coverage, ["position"]),
        ["run_id", "is_valid", "start_number", "requested"],
        stored_heights="sum(sign * stored_onwards)",
        missing_heights="requested - sum(sign * stored_onwards)",
        first_missing="min(IF(next_missing - start_number < requested, next_missing, NULL))",
    )


def _probe_coverage(probes: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return the stored height count and first missing height at or above each `position`."""
    # A gap begins at a probe or just after a stored height, so only those positions need a row.
    sources = [
        blocks.selectExpr(
            "stack(2, number, 1, try_add(number, 1), 0) AS (position, stored)"
        ),
        probes.selectExpr("position", "0 AS stored", "true AS probed"),
    ]
    positions = summarise(
        union_all(sources).filter("position IS NOT NULL"),
        ["position"],
        stored="max(stored)",
        probed="bool_or(probed)",
        downwards="-position",
    )
    missing_expr = "IF(stored = 0, position, NULL)"
    return (
        OrderedGroups.of(positions, [], ["downwards"])
        .with_aggregates(
            above=earlier("sum", "stored"), missing_above=earlier("min", missing_expr)
        )
        .rows.filter("probed")
        .selectExpr(
            "position",
            "stored + coalesce(above, 0) AS stored_onwards",
            f"least({missing_expr}, missing_above) AS next_missing",
        )
    )


def find_nonce_anomalies(transactions: DataFrame) -> DataFrame:
    """Return nonce gaps and nonces reused by multiple transactions, per chain and sender."""
    account_key = ["chain_id", "sender"]
    nonces = summarise(
        transactions.selectExpr(
            "chain_id", "lower(from_address) AS sender", "nonce", "hash"
        ),
        [*account_key, "nonce"],
        hashes="count(DISTINCT hash)",
    )
    anomalies_expr = """stack(2,
        'gap', nonce - previous.nonce > 1, previous.nonce + 1, nonce - 1, 0L,
        'reused', hashes > 1, nonce + 0, nonce + 0, hashes
    ) AS (kind, found, first_nonce, last_nonce, transactions)"""
    return (
        with_previous(nonces, account_key, ["nonce"])
        .selectExpr(*account_key, anomalies_expr)
        .filter("found")
        .selectExpr(
            *account_key,
            "CAST(first_nonce AS decimal(20,0)) AS first_nonce",
            "CAST(last_nonce AS decimal(20,0)) AS last_nonce",
            "kind",
            "transactions",
        )
    )
