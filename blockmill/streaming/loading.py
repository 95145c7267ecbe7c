"""Streaming ingestion into the warehouse from RPC responses or landed files.

Every row carries its arrival order, and upserts keep the latest version of each key regardless of
when it is processed. The tables are therefore independent of batching, ordering and restarts.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from blockmill import scratch
from blockmill.entities import ENTITIES, Entity
from blockmill.ingest import records, responses
from blockmill.ingest.responses import DEFAULT_RULES, DecodeRules
from blockmill.session import run_concurrently
from blockmill.sinks.journal import Journal
from blockmill.sinks.warehouse import Warehouse, with_invocation_id
from blockmill.sources import files
from blockmill.streaming.runner import StreamSettings, start, create_tick_stream
from blockmill.warehouse import load


def ingest_responses(
    stream: DataFrame,
    warehouse: Warehouse,
    settings: StreamSettings,
    rules: DecodeRules = DEFAULT_RULES,
) -> StreamingQuery:
    """Validate and decode responses, upsert their records by hash, and store rejected heights.

    A record that references a different block than the one in its response gets a null `datetime`,
    because looking one up would depend on what else is in the micro-batch.
    """

    def upsert(parsed: DataFrame, entity: Entity, batch: str) -> None:
        decoded = records.decode_records(parsed, entity, rules)
        updates = decoded.withColumn(
            "datetime", F.expr("IF(in_own_block, datetime, NULL)")
        )
        warehouse.table(entity).keep_latest(
            with_invocation_id(updates, batch), entity.key
        )

    def process_batch(parsed: DataFrame, batch: str) -> None:
        jobs = [partial(upsert, parsed, entity, batch) for entity in ENTITIES]
        write_rejects = partial(
            warehouse.rejects.write, batch, responses.rejects(parsed, rules)
        )
        run_concurrently(warehouse.spark, [*jobs, write_rejects])

    return start(responses.parse_responses(stream, rules), process_batch, settings)


def load_file_writes(
    stream: DataFrame, warehouse: Warehouse, settings: StreamSettings
) -> StreamingQuery:
    """Upsert records from each readable file version by key, and quarantine unreadable ones."""
    return start(files.parse_files(stream), partial(_merge_files, warehouse), settings)


def load_folder(
    folder: str,
    warehouse: Warehouse,
    settings: StreamSettings,
    line_per_record: bool = False,
) -> StreamingQuery:
    """Load a landing folder like `load_file_writes`, listing it on every trigger.

    Spark's file source reads each path only once and ignores files with old modification times.
    Instead, the listing is compared with a manifest of loaded paths, times and sizes, stored in
    the checkpoint directory.
    """
    spark = warehouse.spark
    manifest = Journal(
        spark, f"{settings.checkpoint}/loaded_files", files.VERSION_SCHEMA
    )

    def process_batch(_: DataFrame, batch: str) -> None:
        listing = files.list_file_versions(spark, folder)
        loaded = manifest.read()
        new_files = listing.join(
            loaded.filter(F.col("entry") != batch), listing.columns, "left_anti"
        )
        new_files, file_count = scratch.store_and_observe(new_files, "count(*)")
        if file_count:
            parsed = files.parse_files(
                files.read_file_versions(folder, new_files, line_per_record)
            )
            _merge_files(warehouse, scratch.store(parsed), batch)
            manifest.write(batch, new_files)

    return start(create_tick_stream(spark), process_batch, settings)


def _merge_files(warehouse: Warehouse, parsed: DataFrame, batch: str) -> None:
    def upsert(entity: Entity, updates: DataFrame) -> None:
        warehouse.table(entity).keep_latest(
            with_invocation_id(updates, batch), entity.key
        )

    load.route_parsed_files(
        parsed, upsert, warehouse.quarantine, batch, load.MERGE_REJECT_CONDITION
    )
