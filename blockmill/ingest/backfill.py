"""Checkpointed backfills that can be interrupted at any point and resumed."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame

from blockmill import scratch
from blockmill.entities import (
    ARRIVAL_ORDER_COLUMN,
    BLOCKS,
    ENTITIES,
    RECEIPTS,
    TRANSACTIONS,
    Entity,
)
from blockmill.filesystem import SharedPath
from blockmill.ingest import indexer, records, responses
from blockmill.ingest.responses import IS_ACCEPTED, DEFAULT_RULES, DecodeRules
from blockmill.ingest.run_log import RunLog
from blockmill.operators.frames import summarise, union_all
from blockmill.session import run_concurrently
from blockmill.sinks.journal import Journal
from blockmill.sinks.landing import Landing
from blockmill.sources.rpc import Endpoint, ResponseSource
from blockmill.sources.runs import single_run, starting_run

logger = logging.getLogger(__name__)

PROGRESS_SCHEMA = (
    "requested_number bigint, state string, attempts bigint, run_id bigint, block_hash string, "
    "tx_count bigint, receipt_count bigint"
)
_HEADER_SCHEMA = (
    "run_id bigint, requested_number bigint, block_number bigint, datetime timestamp, "
    "named array<bigint>, misplaced boolean"
)
_MATCHES_REQUESTED_BLOCK = "(in_own_block AND block_number = requested_number)"
_MISMATCHED_RECORDS = "strays"
_MAX_HEIGHT = 2**63 - 1


@dataclass(frozen=True, order=True)
class HeightRange:
    """An inclusive range of block heights from `first` to `last`."""

    first: int
    last: int

    @property
    def name(self) -> str:
        return f"{self.first}-{self.last}"

    def of(self, df: DataFrame) -> DataFrame:
        return df.filter(f"requested_number BETWEEN {self.first} AND {self.last}")


def split_range_by_size(start: int, count: int, size: int) -> list[HeightRange]:
    """Split a range into batches of at most `size` block heights."""
    end = start + count
    return [
        HeightRange(first, min(first + size, end) - 1)
        for first in range(start, end, size)
    ]


def split_range_evenly(responses_df: DataFrame, num_batches: int) -> list[HeightRange]:
    """Split the responses' height range evenly into at most `num_batches` batches.

    The first and last batches are extended to cover all possible heights.
    """
    min_max_exprs = (f"coalesce({agg}(requested_number), 0)" for agg in ("min", "max"))
    low, high = responses_df.selectExpr(*min_max_exprs).first()
    split_points = {
        low + (high - low) * index // num_batches for index in range(1, num_batches)
    }
    bounds = sorted({0, *split_points, _MAX_HEIGHT + 1})
    return [HeightRange(first, end - 1) for first, end in pairwise(bounds)]


@dataclass(frozen=True)
class Backfill:
    """Fetches and lands the batches in `portions` in ascending order, checkpointing to `folder`.

    A record whose block height differs from the requested height may take its timestamp from a
    block in a later batch. These mismatched records are staged and landed last, so the output
    matches that of a single ingest. Every step overwrites its own output, so an interrupted step
    is safe to rerun.
    """

    fetch: Callable[[HeightRange], DataFrame]
    portions: Sequence[HeightRange]
    landing: Landing
    folder: str
    rules: DecodeRules = DEFAULT_RULES

    def run(self, max_batches: int | None = None) -> bool:
        """Resume the backfill for at most `max_batches` and return whether it is complete."""
        checkpoint_dir = SharedPath(self.landing.spark, f"{self.folder}/done")
        completed = set(checkpoint_dir.names())
        if completed - {_MISMATCHED_RECORDS, *(batch.name for batch in self.portions)}:
            raise ValueError(f"{self.folder} belongs to a backfill with other portions")
        pending = sorted(
            batch for batch in self.portions if batch.name not in completed
        )
        steps = {
            batch.name: partial(self._land, batch) for batch in pending[:max_batches]
        }
        is_complete = len(steps) == len(pending)
        if is_complete and _MISMATCHED_RECORDS not in completed:
            steps[_MISMATCHED_RECORDS] = self._land_strays
        for name, step in steps.items():
            with scratch.scope(self.landing.spark):
                step()
            (checkpoint_dir / name).touch()
            logger.info("Landed %s", name)
        return is_complete

    def progress(self) -> DataFrame:
        """Return the state ('loaded' or 'rejected') and run id of each height in landed batches."""
        return self._progress.read().drop("entry")

    @property
    def _progress(self) -> Journal:
        return Journal(self.landing.spark, f"{self.folder}/progress", PROGRESS_SCHEMA)

    @property
    def _headers(self) -> Journal:
        return Journal(self.landing.spark, f"{self.folder}/headers", _HEADER_SCHEMA)

    def _strays(self, entity: Entity) -> Journal:
        schema = f"{entity.schema}, {ARRIVAL_ORDER_COLUMN} array<bigint>, run_id bigint, requested_number bigint"
        return Journal(self.landing.spark, f"{self.folder}/stray_{entity.name}", schema)

    def _land(self, batch: HeightRange) -> None:
        parsed_df = scratch.store(
            responses.parse_responses(self.fetch(batch), self.rules)
        )
        headers_df = records.extract_block_headers(parsed_df)
        # An earlier batch may have returned a block at one of these heights. Records that
        # reference that block take its timestamp.
        mismatched_headers_df = self._headers.read().filter(
            f"misplaced AND requested_number < {batch.first}"
        )
        overrides_df = scratch.store(
            records.get_timestamp_overrides_from_headers(
                union_all([headers_df, mismatched_headers_df]), self.rules
            )
        )

        def write_entity(entity: Entity) -> None:
            decoded_df = records.decode_records(parsed_df, entity, self.rules)
            if entity is not BLOCKS:
                self._strays(entity).write(
                    batch.name, decoded_df.filter(f"NOT {_MATCHES_REQUESTED_BLOCK}")
                )
                decoded_df = records.apply_timestamp_overrides(
                    decoded_df.filter(_MATCHES_REQUESTED_BLOCK), overrides_df
                )
            self.landing.write(entity, decoded_df)

        flagged_headers_df = headers_df.selectExpr(
            "*", "block_number != requested_number AS misplaced"
        )
        rejects_df = responses.rejects(parsed_df, self.rules)
        auxiliary_writes = [
            partial(self._headers.write, batch.name, flagged_headers_df),
            partial(self.landing.rejects.write, f"backfill-{batch.name}", rejects_df),
        ]
        run_concurrently(
            self.landing.spark,
            [
                *(partial(write_entity, entity) for entity in ENTITIES),
                *auxiliary_writes,
            ],
        )
        self._progress.write(batch.name, get_height_progress(parsed_df))

    def _land_strays(self) -> None:
        mismatched_dfs = {
            entity: self._strays(entity).read() for entity in (TRANSACTIONS, RECEIPTS)
        }
        pending = [entity for entity, df in mismatched_dfs.items() if not df.isEmpty()]
        if not pending:
            return
        overrides_df = scratch.store(
            records.get_timestamp_overrides_from_headers(
                self._headers.read(), self.rules
            )
        )

        def write_entity(entity: Entity) -> None:
            self.landing.write(
                entity,
                records.apply_timestamp_overrides(mismatched_dfs[entity], overrides_df),
            )

        run_concurrently(
            self.landing.spark, (partial(write_entity, entity) for entity in pending)
        )


def create_backfill(
    source: ResponseSource | Endpoint,
    landing: Landing,
    start: int | str | None,
    count: int | str | None,
    batch_size: int,
    run_id: int | None = None,
    rules: DecodeRules = DEFAULT_RULES,
    run_log: RunLog | None = None,
) -> Backfill:
    """Create a backfill for a height range, storing its progress and run id in the landing zone."""
    spark = landing.spark
    _, start, count = single_run(spark, 0, start, count).first()
    state_dir = SharedPath(spark, f"{landing.folder}/backfills/{start}+{count}")
    if not (state_dir / "run").names():
        (
            state_dir / f"run/{indexer.new_run_id() if run_id is None else run_id}"
        ).touch()
    (first_run_id,) = map(int, (state_dir / "run").names())
    if run_log:
        run_log.record_starts(starting_run(spark, first_run_id, start, count))
        source = run_log.recording(source)

    def fetch_batch(batch: HeightRange) -> DataFrame:
        num_heights = batch.last - batch.first + 1
        return source.responses(
            single_run(spark, first_run_id, batch.first, num_heights)
        )

    return Backfill(
        fetch_batch,
        split_range_by_size(start, count, batch_size),
        landing,
        str(state_dir),
        rules,
    )


def get_height_progress(parsed_df: DataFrame) -> DataFrame:
    """Summarise each height by its latest accepted response, falling back to its latest overall."""
    attempts_df = responses.deduplicate_responses(
        parsed_df,
        f"{IS_ACCEPTED} AS accepted",
        "block.hash AS block_hash",
        "bigint(array_size(transactions)) AS tx_count",
        "bigint(array_size(receipts)) AS receipt_count",
    )
    return summarise(
        attempts_df,
        ["requested_number"],
        attempts="count(*)",
        best="max(struct(accepted, run_id, block_hash, tx_count, receipt_count))",
    ).selectExpr(
        "requested_number",
        "IF(best.accepted, 'loaded', 'rejected') AS state",
        "attempts",
        "best.run_id",
        "best.block_hash",
        "best.tx_count",
        "best.receipt_count",
    )
