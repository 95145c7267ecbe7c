"""Loading landed files into the warehouse: full refresh, upsert, or incremental by timestamp.

`files` DataFrames come from `blockmill.sources.files`, which reads a folder or a table of writes.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blockmill import scratch
from blockmill.entities import ENTITIES, Entity
from blockmill.functions import times
from blockmill.operators.frames import lookup_join, union_all
from blockmill.session import run_concurrently
from blockmill.sinks.journal import Journal
from blockmill.sinks.warehouse import Warehouse, with_invocation_id
from blockmill.sources import files as landed
from blockmill.sources.dataset import Tables

MERGE_REJECT_CONDITION = f"{landed.IS_UNREADABLE} OR {landed.IS_MISSING_KEY}"


def rebuild(
    files: DataFrame,
    warehouse: Warehouse,
    invocation_id: str,
    entities: Sequence[Entity] = ENTITIES,
) -> None:
    """Overwrite each table with one row per readable file, without deduplicating."""

    def write(entity: Entity, records: DataFrame) -> None:
        warehouse.table(entity).overwrite(with_invocation_id(records, invocation_id))

    with scratch.scope(warehouse.spark):
        parsed = scratch.store(
            landed.parse_files(landed.filter_files_by_entity(files, entities), entities)
        )
        route_parsed_files(
            parsed,
            write,
            warehouse.quarantine,
            invocation_id,
            landed.IS_UNREADABLE,
            entities,
        )


def upsert(
    files: DataFrame, warehouse: Warehouse, invocation_id: str, only_newer: bool = False
) -> None:
    """Upsert the latest readable file for each key, replacing stored rows with the same key."""

    def write(entity: Entity, records: DataFrame) -> None:
        table = warehouse.table(entity)
        if only_newer:
            records = records.filter(
                F.col("datetime") > get_high_water_mark(table.read())
            )
        table.upsert(with_invocation_id(records, invocation_id), entity.key)

    with scratch.scope(warehouse.spark):
        parsed = scratch.store(landed.parse_files(files))
        route_parsed_files(
            parsed, write, warehouse.quarantine, invocation_id, MERGE_REJECT_CONDITION
        )


def load_incrementally(
    files: DataFrame,
    warehouse: Warehouse,
    invocation_id: str,
    full_refresh: bool = False,
) -> None:
    """Upsert records strictly newer than their table's high-water mark, or run a full refresh.

    Backfills and records exactly at the mark are skipped; `preview_incremental_load` lists them.
    """
    if full_refresh:
        rebuild(files, warehouse, invocation_id)
    else:
        upsert(files, warehouse, invocation_id, only_newer=True)


def route_parsed_files(
    parsed: DataFrame,
    write: Callable[[Entity, DataFrame], None],
    quarantine: Journal,
    entry_id: str,
    reject_condition: str,
    entities: Sequence[Entity] = ENTITIES,
) -> None:
    """Quarantine the files matching `reject_condition`, and write the rest per entity.

    `parsed` should already be materialised.
    """
    accepted = parsed.filter(f"({reject_condition}) IS NOT TRUE")
    rejected = parsed.filter(reject_condition).select(
        "file_path", "write_id", "problem", "file_text"
    )
    jobs = [
        partial(write, entity, landed.extract_readable_records(accepted, entity))
        for entity in entities
    ]
    run_concurrently(
        parsed.sparkSession, [*jobs, partial(quarantine.write, entry_id, rejected)]
    )


def get_high_water_mark(table: DataFrame) -> Column:
    """Return a scalar subquery for the table's latest timestamp, or the epoch if it is empty."""
    return table.selectExpr(f"coalesce(max(datetime), {times.EPOCH})").scalar()


def find_file_problems(files: DataFrame) -> DataFrame:
    """Return the files a load would ignore, reject, or accept without a key, height or timestamp."""
    metadata_columns = [column for column in files.columns if column != "file_text"]
    problem_files = landed.parse_files(files).filter("problem IS NOT NULL")
    return problem_files.selectExpr(*metadata_columns, "problem AS reason")


def preview_incremental_load(files: DataFrame, tables: Tables) -> DataFrame:
    """Compare each readable file's timestamp with its table's high-water mark.

    A file is `lost` if an incremental load would skip it and its key is not already stored.
    """
    key_fields = ", ".join(f"{entity.name}.{entity.key}" for entity in ENTITIES)
    timestamp_fields = ", ".join(f"{entity.name}.datetime" for entity in ENTITIES)
    incoming = scratch.store(
        landed.parse_files(files)
        .filter(landed.IS_READABLE)
        .selectExpr(
            "file_path",
            "entity",
            f"coalesce({key_fields}) AS record_key",
            f"coalesce({timestamp_fields}) AS datetime",
        )
    )
    join_keys = ["entity", "record_key"]
    stored_keys = union_all(
        table.selectExpr(*entity.identity) for entity, table in tables.items()
    )
    # The tables are much larger than the landing folder, so filter to its keys before aggregating.
    matched_keys = lookup_join(
        stored_keys, incoming.select(*join_keys).distinct(), join_keys, "left_semi"
    )
    high_water_marks = (
        F.when(F.expr(f"entity = '{entity.name}'"), get_high_water_mark(table))
        for entity, table in tables.items()
    )
    return (
        lookup_join(
            incoming,
            matched_keys.selectExpr(*join_keys, "true AS known").distinct(),
            join_keys,
        )
        .withColumn("mark", F.coalesce(*high_water_marks))
        .selectExpr(
            "file_path",
            "entity",
            "datetime",
            """CASE WHEN datetime > mark THEN 'newer' WHEN datetime = mark THEN 'tied'
                    WHEN datetime < mark THEN 'older' ELSE 'no_time' END AS verdict""",
            "known IS NOT NULL AS key_stored",
        )
        .selectExpr("*", "verdict != 'newer' AND NOT key_stored AS lost")
    )
