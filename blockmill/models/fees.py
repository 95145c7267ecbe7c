"""Forecast the next block's base fee."""

from itertools import pairwise

from pyspark.sql import DataFrame

from blockmill.models import training
from blockmill.operators.frames import deduplicate_by_key
from blockmill.warehouse.forks import with_parent

# Knots of the piecewise linear fee curve, as fractions of the gas limit: 0, then 1/4096 up to 1.
_KNOTS = [0.0, *(2.0**-power for power in range(12, -1, -1))]


def forecast_base_fees(blocks: DataFrame) -> DataFrame:
    """Forecast each block's base fee from its parent block.

    Each chain adjusts the fee based on the parent's gas utilisation, with its own target and cap.
    The adjustment is fitted as a piecewise linear function, so no chain-specific rules are needed.
    """
    block_fees = deduplicate_by_key(
        blocks.filter("base_fee_per_gas > 0"),
        "hash",
        "number",
        "parent_hash",
        "datetime",
        "base_fee_per_gas AS fee",
        "coalesce(try_divide(double(gas_used), double(gas_limit)), 0D) AS fullness",
    )
    child_blocks = with_parent(block_fees, "fee", "fullness").filter(
        "parent IS NOT NULL"
    )
    examples = training.split_by_time(child_blocks)
    basis_exprs = [
        f"least(greatest(parent.fullness, {low}D), {high}D)"
        for low, high in pairwise(_KNOTS)
    ]
    log_change_sql = training.fit_linear(
        examples, "ln(fee) - ln(parent.fee)", basis_exprs
    )
    return examples.selectExpr(
        "hash",
        "number",
        "held_out",
        "parent.fee AS parent_base_fee",
        "fee AS base_fee_per_gas",
        f"least(greatest(double(parent.fee) * exp({log_change_sql}), 1D), {2**64}D) AS predicted_base_fee",
    )
