"""Smart contract analytics: deployments and method calls."""

from pyspark.sql import DataFrame

from blockmill import scratch
from blockmill.analytics.columns import SELECTOR, SENDER
from blockmill.operators.frames import (
    deduplicate_by_key,
    lookup_join,
    summarise,
    union_all,
)
from blockmill.operators.ordered import OrderedGroups, earlier, exact_percentiles

_TX_POSITION = "struct(block_number, transaction_index) AS place"


def method_statistics(transactions: DataFrame, receipts: DataFrame) -> DataFrame:
    """Aggregate calls, callers, outcomes and gas per successful call by contract and selector."""
    method_key = ["contract", "selector"]
    calls = transactions.filter(
        "to_address IS NOT NULL AND input RLIKE '^0x[0-9a-fA-F]{8}'"
    ).selectExpr(
        "hash", "lower(to_address) AS contract", f"{SELECTOR} AS selector", SENDER
    )
    outcomes = deduplicate_by_key(
        receipts, "transaction_hash", "status", "IF(status, gas_used, NULL) AS gas"
    ).withColumnRenamed("transaction_hash", "hash")
    gas_histogram = summarise(
        deduplicate_by_key(calls, "hash", *method_key).join(outcomes, "hash", "left"),
        [*method_key, "gas"],
        calls="count(*)",
        succeeded="count_if(status)",
        failed="count_if(NOT status)",
    )
    gas_stats = exact_percentiles(
        gas_histogram,
        method_key,
        value="gas",
        weight="succeeded",
        percents={"median_gas": 50, "max_gas": 100},
        **{name: f"sum({name})" for name in ("calls", "succeeded", "failed")},
    )
    sender_counts = summarise(calls, method_key, senders="count(DISTINCT sender)")
    return gas_stats.join(sender_counts, method_key).select(
        *method_key, "calls", "senders", "succeeded", "failed", "median_gas", "max_gas"
    )


def deployments(transactions: DataFrame, receipts: DataFrame) -> DataFrame:
    """Return each successful deployment with its code size and post-deployment call statistics."""
    deployed_contracts = scratch.store(
        deduplicate_by_key(
            receipts.filter("status AND contract_address IS NOT NULL"),
            "transaction_hash",
            "lower(contract_address) AS contract",
            "lower(from_address) AS creator",
            "datetime AS created_at",
            _TX_POSITION,
        )
    )
    input_sizes = transactions.selectExpr(
        "hash AS transaction_hash",
        "(length(input) - IF(startswith(input, '0x'), 2, 0)) div 2 AS code_bytes",
    )
    code_sizes = lookup_join(
        input_sizes,
        deployed_contracts.select("transaction_hash"),
        ["transaction_hash"],
        "left_semi",
    )
    contracts_with_size = deployed_contracts.join(
        code_sizes.dropDuplicates(["transaction_hash"]), "transaction_hash", "left"
    )
    return lookup_join(
        contracts_with_size,
        _aggregate_post_deployment_calls(deployed_contracts, transactions),
        ["contract", "place"],
    ).selectExpr(
        "transaction_hash",
        "contract AS contract_address",
        "creator",
        "place.block_number",
        "created_at",
        "code_bytes",
        "coalesce(calls, 0) AS calls",
        "coalesce(callers, 0) AS callers",
        "first_call_at",
    )


def _aggregate_post_deployment_calls(
    deployed_contracts: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Compute call count, caller count and first call time after each deployment position (`place`).

    An address can be redeployed many times. To avoid joining every deployment to every call, this
    uses running aggregates in reverse chain order and counts each caller at its last call.
    """
    calls = scratch.store(
        _aggregate_calls_by_position(deployed_contracts, transactions)
    )
    last_calls = summarise(
        calls, ["contract", "sender"], moment="max(moment)", leaving="1"
    )
    deployment_events = deployed_contracts.selectExpr(
        "contract", "struct(place, false AS behind) AS moment"
    )
    events = summarise(
        union_all([calls, last_calls, deployment_events]),
        ["contract", "moment"],
        made="sum(made)",
        leaving="sum(leaving)",
        earliest="min(earliest)",
        backwards="""struct(
            ~moment.place.block_number, ~moment.place.transaction_index, NOT moment.behind)""",
    )
    return (
        OrderedGroups.of(events, ["contract"], ["backwards"])
        .with_aggregates(
            calls=earlier("sum", "made"),
            callers=earlier("sum", "leaving"),
            first_call_at=earlier("min", "earliest"),
        )
        .rows.filter("NOT moment.behind")
        .select("contract", "moment.place", "calls", "callers", "first_call_at")
    )


def _aggregate_calls_by_position(
    deployed_contracts: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Aggregate post-deployment calls by contract, sender and position (`moment`).

    Calls after a contract's last deployment, normally all of them, share one position just after it.
    """
    deployment_bounds = summarise(
        deployed_contracts,
        ["contract"],
        first_place="min(place)",
        last_place="max(place)",
    )
    candidate_calls = transactions.selectExpr(
        "hash", "lower(to_address) AS contract", SENDER, "datetime", _TX_POSITION
    )
    calls = deduplicate_by_key(
        lookup_join(candidate_calls, deployment_bounds, ["contract"], "inner").filter(
            "place > first_place"
        ),
        "hash",
        "contract",
        "sender",
        "datetime",
        "struct(least(place, last_place) AS place, place > last_place AS behind) AS moment",
    )
    return summarise(
        calls,
        ["contract", "sender", "moment"],
        made="count(*)",
        earliest="min(datetime)",
    )
