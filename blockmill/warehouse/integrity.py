"""Consistency checks across stored blocks, transactions and receipts. Duplicate rows count once."""

from pyspark.sql import DataFrame

from blockmill.entities import BLOCKS, RECEIPTS, TRANSACTIONS
from blockmill.functions import amounts, quantities, times
from blockmill.operators.frames import (
    deduplicate_by_key,
    lookup_join,
    summarise,
    union_all,
)
from blockmill.operators.ordered import with_previous
from blockmill.sources.dataset import Tables
from blockmill.warehouse.forks import with_parent

_BLOOM_BYTES = 256


def check_parent_links(blocks: DataFrame) -> DataFrame:
    """Check that each block's parent is stored at the previous height, and count its siblings."""
    headers = deduplicate_by_key(blocks, "hash", "number", "parent_hash", "datetime")
    counts_by_height = summarise(
        headers.selectExpr(
            "stack(2, number, true, try_add(number, 1), false) AS (number, here)"
        ),
        ["number"],
        blocks_here="count_if(here)",
        blocks_below="count_if(NOT here)",
    )
    return lookup_join(
        with_parent(headers, "datetime"), counts_by_height, ["number"]
    ).selectExpr(
        "hash",
        "number",
        """CASE WHEN parent IS NOT NULL THEN 'linked' WHEN blocks_below > 0 THEN 'wrong_parent'
                ELSE 'no_previous' END AS link""",
        f"{times.seconds_between('parent.datetime', 'datetime')} AS seconds_since_parent",
        "blocks_here - 1 AS siblings",
    )


def find_receipt_mismatches(transactions: DataFrame, receipts: DataFrame) -> DataFrame:
    """Return each hash whose transaction or receipt is missing, or where the two do not match."""
    position_sql = "struct(block_hash, block_number, transaction_index) AS place"
    combined = union_all(
        [
            transactions.selectExpr(
                "hash", f"struct({position_sql}, datetime, gas_price AS price) AS tx"
            ),
            receipts.selectExpr(
                "transaction_hash AS hash",
                f"struct({position_sql}, datetime, effective_gas_price AS price) AS receipt",
            ),
        ]
    )
    return (
        summarise(combined, ["hash"], tx="max(tx)", receipt="max(receipt)")
        .selectExpr(
            "hash",
            """CASE WHEN receipt IS NULL THEN 'no_receipt'
                    WHEN tx IS NULL THEN 'no_transaction'
                    WHEN tx.place != receipt.place THEN 'other_place'
                    WHEN tx.datetime != receipt.datetime THEN 'other_time'
                    WHEN tx.price != receipt.price THEN 'other_price' END AS problem""",
            "tx.place.block_number AS tx_block_number",
            "receipt.place.block_number AS receipt_block_number",
        )
        .filter("problem IS NOT NULL")
    )


def reconcile_transaction_hashes(tables: Tables) -> DataFrame:
    """Reconcile each block's transaction hash list with its stored transactions and receipts."""
    references = union_all(
        [
            tables[BLOCKS].selectExpr(
                "hash",
                "number",
                "explode_outer(transaction_hashes) AS record",
                "true AS in_block",
            ),
            tables[TRANSACTIONS].selectExpr(
                "block_hash AS hash", "hash AS record", "true AS as_tx"
            ),
            tables[RECEIPTS].selectExpr(
                "block_hash AS hash", "transaction_hash AS record", "true AS as_receipt"
            ),
        ]
    )
    presence_exprs = {
        flag: f"count({flag}) > 0" for flag in ("in_block", "as_tx", "as_receipt")
    }
    records = summarise(
        references, ["hash", "record"], number="max(number)", **presence_exprs
    )
    is_listed = "in_block AND record IS NOT NULL"
    counts = summarise(
        records,
        ["hash"],
        is_block="bool_or(in_block)",
        number="max(number)",
        listed=f"count_if({is_listed})",
        missing_transactions=f"count_if({is_listed} AND NOT as_tx)",
        missing_receipts=f"count_if({is_listed} AND NOT as_receipt)",
        unlisted="count_if(as_tx AND NOT in_block) + count_if(as_receipt AND NOT in_block)",
    )
    return counts.filter("is_block").selectExpr(
        "* EXCEPT (is_block)",
        "missing_transactions + missing_receipts + unlisted = 0 AS complete",
    )


def check_receipt_totals(blocks: DataFrame, receipts: DataFrame) -> DataFrame:
    """Check each block's gas and logs bloom against its receipts, and verify cumulative gas."""
    unique_receipts = deduplicate_by_key(
        receipts,
        "transaction_hash",
        "block_hash AS hash",
        "transaction_index",
        "gas_used",
        "cumulative_gas_used AS running",
    )
    gas_totals = summarise(
        with_previous(
            unique_receipts,
            ["hash"],
            ["transaction_index", "transaction_hash"],
            "running",
        ),
        ["hash"],
        receipts="count(*)",
        receipts_gas=amounts.total("gas_used"),
        broken_steps="count_if(running != gas_used + coalesce(previous.running, 0))",
    )
    is_valid_bloom = quantities.is_hex_data("logs_bloom", 2 * _BLOOM_BYTES)
    bloom_sql = f"IF({is_valid_bloom}, unhex(substr(logs_bloom, 3)), NULL) AS bloom"
    # Duplicates don't affect a bitwise OR, so the wide blooms are aggregated before any shuffle.
    merged_blooms = summarise(
        receipts.selectExpr("block_hash AS hash", bloom_sql),
        ["hash"],
        merged_bloom=f"substr(bitmap_or_agg(bloom), 1, {_BLOOM_BYTES})",
        bad_blooms="count_if(bloom IS NULL)",
    )
    empty_bloom_sql = f"unhex(repeat('00', {_BLOOM_BYTES}))"
    return (
        deduplicate_by_key(blocks, "hash", "number", "gas_used", bloom_sql)
        .join(gas_totals, "hash", "left")
        .join(merged_blooms, "hash", "left")
        .selectExpr(
            "hash",
            "number",
            "coalesce(receipts, 0) AS receipts",
            "coalesce(receipts_gas, 0) AS receipts_gas",
            "coalesce(receipts_gas, 0) = gas_used AS gas_matches",
            "coalesce(broken_steps, 0) AS broken_steps",
            f"IF(bad_blooms > 0, NULL, bloom = coalesce(merged_bloom, {empty_bloom_sql})) AS bloom_matches",
        )
    )
