"""Track when the node last returned each block, and derive which blocks are stale."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockmill import scratch
from blockmill.entities import BLOCKS
from blockmill.operators.frames import (
    lookup_join,
    prevent_broadcast,
    summarise,
    union_all,
)
from blockmill.operators.graph import find_forest_roots
from blockmill.sinks.table import BucketedTable, BucketSpec
from blockmill.sinks.warehouse import Warehouse
from blockmill.warehouse.forks import with_chain_segment

_HEADER_COLUMNS = ["number", "hash", "parent_hash"]
_SCHEMA = (
    "number bigint, hash string, parent_hash string, last_run bigint, doubted_in bigint, "
    "stale boolean, changed_in string"
)


@dataclass(frozen=True)
class BlockObservations:
    """Maintains a warehouse table with one row of observation state per block.

    `last_run` is null for a block stored by another job, which counts as older than any response.
    `doubted_in` is the run that replaced the block or its nearest replaced ancestor, and
    `changed_in` is the batch that last changed its `stale` flag.
    """

    warehouse: Warehouse

    @property
    def _table(self) -> BucketedTable:
        path = f"{self.warehouse.folder}/block_sightings.parquet"
        bucket_spec = BucketSpec.by_height("number", self.warehouse.heights_per_bucket)
        return BucketedTable(self.warehouse.spark, path, _SCHEMA, bucket_spec)

    def verdicts(self, batch_id: str) -> DataFrame:
        """Return the `number`, `hash` and flags of blocks that are `stale` or this batch `changed`."""
        changed = F.col("changed_in").eqNullSafe(batch_id).alias("changed")
        return (
            self._table.read()
            .select("number", "hash", "stale", changed)
            .filter("stale OR changed")
        )

    def add(self, blocks: DataFrame, batch_id: str) -> bool:
        """Record blocks with their `run_id` and recompute staleness from their minimum height up.

        Returns False if there are no blocks.
        """
        table = self._table
        min_height = blocks.selectExpr("min(number)").first()[0]
        if min_height is None:
            return False
        flagged, (min_suspect_height, buckets) = scratch.store_and_observe(
            self._with_replacements(blocks, min_height),
            f"struct(min(IF(doubted_in IS NULL, NULL, number)), {table.buckets.collected})",
        )
        if min_suspect_height is not None:
            candidates = flagged.filter(f"number >= {min_suspect_height}")
            propagated = prevent_broadcast(_propagate_suspect_status(candidates))
            flagged = flagged.drop("doubted_in").join(
                propagated, ["number", "hash"], "left"
            )
        unconfirmed = "doubted_in IS NOT NULL AND (last_run >= doubted_in) IS NOT TRUE"
        changed = F.expr("stale != was_stale OR (stale AND is_stored)")
        updated = (
            flagged.filter(f"number >= {min_height}")
            .withColumn("stale", F.expr(f"replaced OR {unconfirmed}"))
            .withColumn(
                "changed_in", F.when(changed, batch_id).otherwise(F.col("changed_in"))
            )
        )
        unaffected = table.read(buckets).filter(f"number < {min_height}")
        table.overwrite_buckets(set(buckets), union_all([unaffected, updated]))
        return True

    def _with_replacements(self, blocks: DataFrame, min_height: int) -> DataFrame:
        """Return all known blocks from `min_height` up, flagging those that were replaced.

        Blocks one height below are included to carry over their ancestors' suspect status.
        """
        stored = (
            self.warehouse.table(BLOCKS)
            .read_from(min_height)
            .filter("hash IS NOT NULL")
        )
        sources = [
            self._table.read_from(max(min_height - 1, 0)),
            stored.selectExpr(*_HEADER_COLUMNS, "true AS is_stored"),
            blocks.selectExpr(*_HEADER_COLUMNS, "run_id AS last_run"),
        ]
        retained_cols = ("parent_hash", "last_run", "doubted_in", "changed_in")
        known_blocks = summarise(
            union_all(sources),
            ["number", "hash"],
            was_stale="any(stale) IS TRUE",
            is_stored="count(is_stored) > 0",
            **{name: f"max({name})" for name in retained_cols},
        )
        observed_blocks = known_blocks.filter("last_run IS NOT NULL")
        latest = summarise(
            observed_blocks, ["number"], latest="max(struct(last_run, hash))"
        )
        suspect_run_expr = f"CASE WHEN number < {min_height} THEN doubted_in WHEN replaced THEN latest.last_run END"
        return (
            lookup_join(known_blocks, prevent_broadcast(latest), ["number"])
            .withColumn("replaced", F.expr("(hash != latest.hash) IS TRUE"))
            .withColumn("doubted_in", F.expr(suspect_run_expr))
        )


def _propagate_suspect_status(blocks: DataFrame) -> DataFrame:
    """Return suspect blocks and their descendants, each with the nearest non-null `doubted_in`.

    A block with its own `doubted_in` is in a fork or at the minimum height, so it starts a chain
    segment. Propagation therefore runs per segment, regardless of the chain length between forks.
    """
    block_key = "struct(number, hash)"
    segmented = scratch.store(
        with_chain_segment(blocks.select(*_HEADER_COLUMNS, "doubted_in"), block_key)
    )
    segment_ends = summarise(segmented, ["node"], top=f"max({block_key})").selectExpr(
        "top.hash AS parent_hash", "try_add(top.number, 1) AS number", "node AS parent"
    )
    segment_starts = segmented.filter("number = node.number")
    edges = lookup_join(
        segment_starts, prevent_broadcast(segment_ends), ["parent_hash", "number"]
    ).selectExpr("node", "IF(doubted_in IS NULL, parent, NULL) AS parent")
    suspect_roots = segment_starts.filter("doubted_in IS NOT NULL").selectExpr(
        "node AS root", "doubted_in"
    )
    suspect_segments = lookup_join(
        find_forest_roots(edges), prevent_broadcast(suspect_roots), ["root"], "inner"
    )
    suspect_blocks = lookup_join(
        segmented.drop("doubted_in"),
        prevent_broadcast(suspect_segments),
        ["node"],
        "inner",
    )
    return suspect_blocks.select("number", "hash", "doubted_in")
