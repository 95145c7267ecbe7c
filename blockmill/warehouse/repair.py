"""Repair operations for the warehouse tables.

Each repair scans a few narrow columns to find invalid rows, rewrites only the affected buckets, and
returns the changes. Rerunning completes an interrupted repair, and is otherwise a no-op.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockmill import scratch
from blockmill.entities import BLOCKS, RECEIPTS, TRANSACTIONS, Entity
from blockmill.operators.frames import (
    deduplicate_by_key,
    lookup_join,
    summarise,
    union_all,
)
from blockmill.sinks.warehouse import Warehouse
from blockmill.warehouse.forks import resolve_forks


def remove_duplicates(warehouse: Warehouse) -> DataFrame:
    """Deduplicate each table by key, and return the keys that had duplicates."""

    def repair_table(entity: Entity) -> DataFrame:
        table = warehouse.table(entity)
        duplicates, ambiguous_height_count = scratch.store_and_observe(
            _find_duplicate_keys(table.read(), entity), "count_if(NOT at_one_height)"
        )
        # If duplicates share a height, it identifies their bucket. Otherwise an index is needed.
        keys = duplicates.selectExpr(entity.key, f"block_number AS {entity.height}")
        if ambiguous_height_count:
            keys = keys.drop(entity.height)
        location = table.locate(keys)
        table.upsert(table.read_matching(keys, location), entity.key, location)
        if not _find_duplicate_keys(table.read(), entity).isEmpty():
            raise RuntimeError(
                f"{table.path} still repeats keys; is another job writing to it?"
            )
        return duplicates.selectExpr(
            f"'{entity.name}' AS entity",
            f"{entity.key} AS record_key",
            "block_number",
            "copies - 1 AS removed",
        )

    return union_all(warehouse.for_each(repair_table))


def _find_duplicate_keys(df: DataFrame, entity: Entity) -> DataFrame:
    rows_with_key = df.filter(f"{entity.key} IS NOT NULL")
    max_height = f"max({entity.height})"
    min_height = f"min(coalesce({entity.height}, -1))"
    counts = summarise(
        rows_with_key,
        [entity.key],
        copies="count(*)",
        block_number=max_height,
        at_one_height=f"{min_height} >= 0 AND {min_height} = {max_height}",
    )
    return counts.filter("copies > 1")


def restore_block_times(warehouse: Warehouse, blocks: DataFrame) -> DataFrame:
    """Correct transaction and receipt timestamps and heights from `blocks`, joined on block hash."""
    block_lookup = deduplicate_by_key(blocks, "hash", "number", "datetime")
    block_lookup = block_lookup.toDF("block_hash", "true_number", "true_time")

    def repair_table(entity: Entity) -> DataFrame:
        table = warehouse.table(entity)
        key_columns = [entity.key, "block_hash"]
        match_columns = [*key_columns, "block_number", "datetime"]
        mismatches, buckets = scratch.store_and_observe(
            lookup_join(
                table.read().select(*match_columns),
                block_lookup,
                ["block_hash"],
                "inner",
            )
            .filter("NOT (block_number <=> true_number AND datetime <=> true_time)")
            .distinct(),
            table.buckets.collected,
        )
        affected_rows = lookup_join(
            table.read(buckets), mismatches, match_columns, "inner", match_nulls=True
        )
        corrections = {
            "block_number": F.col("true_number"),
            "datetime": F.col("true_time"),
        }
        table.replace(
            mismatches.select(*match_columns),
            scratch.store(affected_rows.withColumns(corrections)),
        )
        old_values = summarise(
            mismatches, key_columns, old="min(struct(block_number, datetime))"
        )
        updated_rows = lookup_join(
            table.read(), old_values, key_columns, "inner", match_nulls=True
        )
        return updated_rows.selectExpr(
            f"'{entity.name}' AS entity",
            f"{entity.key} AS record_key",
            "old.block_number AS old_number",
            "block_number AS new_number",
            "old.datetime AS old_datetime",
            "datetime AS new_datetime",
        ).distinct()

    return union_all(warehouse.for_each(repair_table, [TRANSACTIONS, RECEIPTS]))


def remove_stale_forks(warehouse: Warehouse) -> DataFrame:
    """Move non-canonical blocks, and records of replaced blocks, to the `removed_` tables.

    A record is kept if no block is stored at its height, since there is no evidence of a reorg.
    """
    chain = resolve_forks(warehouse.table(BLOCKS).read())
    canonical = scratch.store(chain.filter("canonical").select("number", "hash"))

    def repair_table(entity: Entity) -> DataFrame:
        table = warehouse.table(entity)
        block_columns = [entity.height, entity.block_hash]
        canonical_hashes = canonical.selectExpr(f"hash AS {entity.block_hash}")
        canonical_by_height = canonical.selectExpr(
            f"number AS {entity.height}", "hash AS canonical_hash"
        )
        block_refs = table.read().select(*block_columns).distinct()
        unmatched_refs = lookup_join(
            block_refs, canonical_hashes, [entity.block_hash], "left_anti"
        )
        stale_refs, buckets = scratch.store_and_observe(
            lookup_join(unmatched_refs, canonical_by_height, [entity.height], "inner"),
            table.buckets.collected,
        )
        stale_rows = scratch.store(
            lookup_join(table.read(buckets), stale_refs, block_columns, "inner")
        )
        warehouse.set_aside(entity, stale_rows)
        table.replace(stale_refs.select(*block_columns))
        return stale_rows.selectExpr(*entity.identity, "canonical_hash").distinct()

    return union_all(warehouse.for_each(repair_table))
