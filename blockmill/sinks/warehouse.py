"""The warehouse: three sorted entity tables and the audit tables of the jobs that load them."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockmill.entities import (
    ARRIVAL_ORDER_COLUMN,
    ENTITIES,
    INVOCATION_ID_COLUMN,
    Entity,
)
from blockmill.session import run_concurrently
from blockmill.sinks.journal import Journal
from blockmill.sinks.landing import REJECT_SCHEMA
from blockmill.sinks.table import HEIGHTS_PER_BUCKET, BucketedTable, BucketSpec
from blockmill.sources.dataset import Tables

T = TypeVar("T")

QUARANTINE_SCHEMA = (
    "file_path string, write_id bigint, problem string, file_text string"
)
TEST_RESULT_SCHEMA = (
    "table_name string, column_name string, test_name string, row_count bigint, "
    "failures bigint, passed boolean"
)


def with_invocation_id(df: DataFrame, invocation_id: str) -> DataFrame:
    """Add the invocation ID of the current load. All tables in a load share the same ID."""
    return df.withColumn(INVOCATION_ID_COLUMN, F.lit(invocation_id))


@dataclass(frozen=True)
class Warehouse:
    """The `raw_blocks`, `raw_transactions` and `raw_receipts` tables, sorted by height and key.

    The directory uses the `Dataset` layout, so any report can read from it.
    """

    spark: SparkSession
    folder: str
    heights_per_bucket: int = HEIGHTS_PER_BUCKET

    def table(self, entity: Entity) -> BucketedTable:
        return self._entity_table(entity.table, entity)

    def removed(self, entity: Entity) -> BucketedTable:
        """Return the archive of rows deleted from the entity's table by chain reorganisations."""
        return self._entity_table(f"removed_{entity.name}", entity)

    def set_aside(self, entity: Entity, df: DataFrame) -> None:
        """Archive stored rows before they are deleted. This operation is idempotent."""
        key_cols = dict.fromkeys([entity.key, entity.block_hash, entity.height])
        self.removed(entity).replace(df.select(*key_cols).distinct(), df)

    def _entity_table(self, name: str, entity: Entity) -> BucketedTable:
        return BucketedTable(
            self.spark,
            f"{self.folder}/{name}.parquet",
            f"{entity.schema}, {INVOCATION_ID_COLUMN} string, {ARRIVAL_ORDER_COLUMN} array<bigint>",
            BucketSpec.by_height(entity.height, self.heights_per_bucket),
            sort_by=(entity.height, entity.key),
        )

    @property
    def quarantine(self) -> Journal:
        """Landing files rejected during a load."""
        return Journal(
            self.spark, f"{self.folder}/quarantine.parquet", QUARANTINE_SCHEMA
        )

    @property
    def rejects(self) -> Journal:
        """Heights that a stream failed to ingest, with their response bodies and errors."""
        return Journal(
            self.spark, f"{self.folder}/rejected_heights.parquet", REJECT_SCHEMA
        )

    @property
    def test_results(self) -> Journal:
        return Journal(
            self.spark, f"{self.folder}/test_results.parquet", TEST_RESULT_SCHEMA
        )

    def read(self, height_range: tuple[int, int] | None = None) -> Tables:
        """Read the entity tables for a read-only job, optionally filtered to `height_range`."""
        return {entity: self.table(entity).peek(height_range) for entity in ENTITIES}

    def for_each(
        self, job: Callable[[Entity], T], entities: Iterable[Entity] = ENTITIES
    ) -> list[T]:
        """Run a job for each entity concurrently."""
        return run_concurrently(
            self.spark, (partial(job, entity) for entity in entities)
        )

    def copy_from(self, tables: Tables) -> Warehouse:
        """Overwrite the tables with seed rows, which rank as older than any later ingested row."""

        def copy_table(entity: Entity) -> None:
            arrival = F.expr("CAST(NULL AS array<bigint>)")
            self.table(entity).overwrite(
                tables[entity].withColumn(ARRIVAL_ORDER_COLUMN, arrival)
            )

        self.for_each(copy_table, tables)
        return self
