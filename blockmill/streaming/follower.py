"""Keep the warehouse in sync with the chain head, handling reorgs.

The latest response for a height is authoritative. A block it replaces is *stale*, as are any
descendants that the node hasn't confirmed since. The main tables hold one version of each record
from non-stale blocks; all other versions move to the `removed_` tables, and are restored if their
block becomes canonical again. The result depends only on the responses received so far, not on
batching or restarts.
"""

from dataclasses import dataclass, replace
from functools import partial
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from blockmill import scratch
from blockmill.entities import (
    ARRIVAL_ORDER_COLUMN,
    BLOCKS,
    ENTITIES,
    RECEIPTS,
    TRANSACTIONS,
    Entity,
)
from blockmill.ingest import records, responses
from blockmill.ingest.responses import IS_ACCEPTED, DEFAULT_RULES, DecodeRules
from blockmill.operators.frames import lookup_join, summarise, union_all
from blockmill.session import run_concurrently
from blockmill.sinks.table import RECORD_CODEC, BucketedTable, BucketSpec
from blockmill.sinks.warehouse import Warehouse, with_invocation_id
from blockmill.sources.chain_head import HeadReader, stream_head_runs
from blockmill.sources.rpc import ResponseSource
from blockmill.sources.runs import wanted_heights
from blockmill.streaming.runner import StreamSettings, start
from blockmill.streaming.sightings import BlockObservations


@dataclass(frozen=True)
class ChainFollower:
    """Applies a node's RPC responses to a warehouse."""

    warehouse: Warehouse
    rules: DecodeRules = DEFAULT_RULES

    def follow_node(
        self, reader: HeadReader, node: ResponseSource, settings: StreamSettings
    ) -> None:
        """Ingest new blocks continuously, or up to the current head if no interval is set."""

        def process_batch(runs: DataFrame, batch_id: str) -> None:
            if not runs.isEmpty():
                parsed = self._fetch(runs, node)
                self._apply(parsed, batch_id)
                self._queue_retries(parsed, batch_id)

        spark = self.warehouse.spark
        if settings.interval:
            start(
                stream_head_runs(spark, reader), process_batch, settings
            ).awaitTermination()
            return
        bounded_stream = stream_head_runs(spark, replace(reader, last=reader.poll()))
        query = start(
            bounded_stream, process_batch, replace(settings, interval="0 seconds")
        )
        try:
            query.processAllAvailable()
        finally:
            query.stop()

    def follow_responses(
        self, stream: DataFrame, settings: StreamSettings
    ) -> StreamingQuery:
        """Apply a stream of externally fetched responses."""
        return start(self._parse(stream), self._apply, settings)

    @property
    def retries(self) -> BucketedTable:
        """Retry queue of rejected or rolled-back heights, with the number of batches waited.

        Each is retried with exponential backoff (after 1, 2, 4, ... batches) until accepted.
        """
        path = f"{self.warehouse.folder}/heights_to_retry.parquet"
        bucket_spec = BucketSpec.by_height("number")
        return BucketedTable(
            self.warehouse.spark, path, "number bigint, waited bigint", bucket_spec
        )

    def _parse(self, raw_responses: DataFrame) -> DataFrame:
        return responses.parse_responses(raw_responses, self.rules, must_agree=True)

    def _fetch(self, runs: DataFrame, node: ResponseSource) -> DataFrame:
        """Fetch the runs and due retries, backtracking until they link to the stored chain."""
        run_id = runs.selectExpr("max(run_id)").first()[0]
        due_retries = (
            self.retries.read().filter("bit_count(waited) = 1").select("number")
        )
        pending = wanted_heights(runs).toDF("number").union(due_retries).distinct()
        fetched = []
        for step in count(1):
            pending, min_height = scratch.store_and_observe(pending, "min(number)")
            if min_height is None:
                break
            single_height_runs = pending.selectExpr(f"{run_id}L", "number", "1L").toDF(
                *runs.columns
            )
            fetched.append(
                scratch.store(self._parse(node.responses(single_height_runs)))
            )
            pending = self._below_broken_links(
                union_all(fetched), min_height, depth=4**step
            )
        return union_all(fetched)

    def _below_broken_links(
        self, parsed: DataFrame, min_height: int, depth: int
    ) -> DataFrame:
        """Return stored heights not yet refetched, up to `depth` below a parent hash mismatch."""
        requested = parsed.selectExpr("requested_number AS number")
        stored = self.warehouse.table(BLOCKS).read_from(max(min_height - depth, 0))
        stored = stored.select("number", "hash").join(requested, "number", "left_anti")
        parents = parsed.filter(IS_ACCEPTED).selectExpr(
            "run_id", "requested_number - 1 AS number", "block.parentHash AS hash"
        )
        mismatches = parents.join(stored, "number", "left_semi").join(
            stored, stored.columns, "left_anti"
        )
        ranges = mismatches.selectExpr(
            "run_id",
            f"greatest(number + 1 - {depth}, 0) AS start_number",
            "number + 1 - start_number AS height_count",
        )
        return wanted_heights(ranges).toDF("number").join(stored, "number", "left_semi")

    def _queue_retries(self, parsed: DataFrame, batch_id: str) -> None:
        heights = [
            self.retries.read().selectExpr("number", "waited + 1 AS waited"),
            parsed.selectExpr(
                "requested_number AS number", f"{IS_ACCEPTED} AS accepted"
            ),
            BlockObservations(self.warehouse)
            .verdicts(batch_id)
            .filter("stale AND changed")
            .select("number"),
        ]
        queue = summarise(
            union_all(heights),
            ["number"],
            waited="coalesce(max(waited), 1)",
            done="any(accepted)",
        )
        self.retries.overwrite(queue.filter("done IS NOT TRUE"))

    def _apply(self, parsed: DataFrame, batch_id: str) -> None:
        rejects = responses.rejects(parsed, self.rules)
        jobs = [partial(self.warehouse.rejects.write, batch_id, rejects)]
        observations = BlockObservations(self.warehouse)
        if observations.add(
            records.decode_records(parsed, BLOCKS, self.rules), batch_id
        ):
            status_by_hash = summarise(
                observations.verdicts(batch_id),
                ["hash"],
                stale="any(stale)",
                changed="any(changed)",
            )
            statuses, change_count = scratch.store_and_observe(
                status_by_hash, "count_if(changed)"
            )
            for entity in ENTITIES:
                # Every record's block hash matches the fetched block, so it shares that height.
                decoded = records.decode_records(parsed, entity, self.rules)
                incoming = with_invocation_id(decoded, batch_id).withColumn(
                    entity.height, F.col("requested_number")
                )
                jobs.append(
                    partial(self._place, entity, incoming, statuses, change_count > 0)
                )
        run_concurrently(self.warehouse.spark, jobs)

    def _place(
        self,
        entity: Entity,
        incoming: DataFrame,
        statuses: DataFrame,
        has_changes: bool,
    ) -> None:
        """Reconcile the main and removed tables for incoming keys and blocks whose status changed.

        A row is written to its new table before it is deleted from the old one, so a replay finds
        all versions.
        """
        table = self.warehouse.table(entity)
        removed = self.warehouse.removed(entity)
        statuses = statuses.withColumnRenamed("hash", entity.block_hash)
        affected = [incoming]
        if has_changes:
            changed_blocks = statuses.filter("changed").select(entity.block_hash)
            affected += [
                table.read_matching(changed_blocks),
                removed.read_matching(changed_blocks),
            ]
        keys = scratch.store(union_all(affected).select(entity.key).dropna().distinct())
        versions = _build_record_versions(
            entity,
            incoming,
            table.read_matching(keys),
            removed.read_matching(keys),
            statuses,
        )
        conditions = {
            "set_aside": "NOT belongs AND NOT is_removed",
            "entering": "belongs AND NOT is_stored",
            "leaving": "NOT belongs AND is_stored",
            "restored": "belongs AND is_removed",
        }
        changes, counts = scratch.store_and_observe(
            _flag_current_versions(entity, versions).filter(
                " OR ".join(conditions.values())
            ),
            f"struct({', '.join(f'count_if({sql}) AS {action}' for action, sql in conditions.items())})",
            compression=RECORD_CODEC,
        )
        by_action = {
            action: changes.filter(sql).select("record.*")
            for action, sql in conditions.items()
        }
        if counts.set_aside:
            removed.append(by_action["set_aside"])
        if counts.leaving:
            table.replace(
                by_action["leaving"].select(_version_key(entity)), by_action["entering"]
            )
        elif counts.entering:
            table.append(by_action["entering"])
        if counts.restored:
            removed.replace(by_action["restored"].select(_version_key(entity)))


def _version_key(entity: Entity) -> list[str]:
    return list(dict.fromkeys([entity.key, entity.block_hash]))


def _build_record_versions(
    entity: Entity,
    incoming: DataFrame,
    stored: DataFrame,
    removed: DataFrame,
    statuses: DataFrame,
) -> DataFrame:
    """Return the first `record` to arrive per key and block, with `stale` and location flags.

    Repartitions by key alone, so selecting each key's current version needs no second shuffle.
    """
    sources = [
        incoming.select(stored.columns),
        stored.selectExpr("*", "true AS is_stored"),
        removed.selectExpr("*", "true AS is_removed"),
    ]
    flagged = lookup_join(
        union_all(sources),
        statuses.filter("stale").drop("changed"),
        [entity.block_hash],
    )
    return summarise(
        flagged.repartition(entity.key),
        _version_key(entity),
        record=f"min_by(struct({', '.join(stored.columns)}), struct({ARRIVAL_ORDER_COLUMN}))",
        stale="count(stale) > 0",
        is_stored="count(is_stored) > 0",
        is_removed="count(is_removed) > 0",
    )


def _flag_current_versions(entity: Entity, versions: DataFrame) -> DataFrame:
    """Add a `belongs` flag marking each key's latest version in a non-stale block."""
    sort_key = (
        f"IF(stale, NULL, struct(record.{ARRIVAL_ORDER_COLUMN}, {entity.block_hash}))"
    )
    max_sort_key = f"max({sort_key}) OVER (PARTITION BY {entity.key})"
    return versions.selectExpr(
        "record",
        "is_stored",
        "is_removed",
        f"({sort_key} = {max_sort_key}) IS TRUE AS belongs",
    )


def get_chain_state(warehouse: Warehouse) -> DataFrame:
    """Return each stored or rolled-back block with its transaction and receipt counts per state."""
    tables_by_state = {"stored": warehouse.table, "rolled_back": warehouse.removed}
    record_states = union_all(
        get_table(entity).read().selectExpr(*entity.identity, f"'{state}' AS state")
        for entity in ENTITIES
        for state, get_table in tables_by_state.items()
    )
    blocks = summarise(
        record_states.repartition("block_hash").distinct(),
        ["block_hash", "state"],
        number=f"max(IF(entity = '{BLOCKS.name}', block_number, NULL))",
        transactions=f"count_if(entity = '{TRANSACTIONS.name}')",
        receipts=f"count_if(entity = '{RECEIPTS.name}')",
    )
    return blocks.filter("number IS NOT NULL").selectExpr(
        "number", "block_hash AS hash", "state", "transactions", "receipts"
    )
