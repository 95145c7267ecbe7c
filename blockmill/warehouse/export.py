"""Small-file compaction and table export to a new folder, in JSON Lines format."""

from functools import partial

from pyspark.sql import DataFrame

from blockmill import scratch
from blockmill.entities import ENTITIES, TRANSACTIONS, Entity
from blockmill.functions import amounts
from blockmill.operators.frames import summarise, union_all
from blockmill.session import run_concurrently, temporary_settings
from blockmill.sinks.journal import Journal
from blockmill.sinks.landing import Landing, serialise_records
from blockmill.sinks.table import RECORD_CODEC
from blockmill.sinks.warehouse import QUARANTINE_SCHEMA
from blockmill.sources import files as landed
from blockmill.sources.dataset import Tables
from blockmill.warehouse.load import route_parsed_files

# A task that writes few buckets can keep a writer open for each, avoiding an extra sort.
_UNSORTED_WRITES = {"spark.sql.maxConcurrentOutputFileWriters": "64"}
# Hashes and signatures are high-entropy, so higher compression levels gain little.
_FAST_GZIP_OPTIONS = {"zlib.compress.level": "BEST_SPEED"}


def compact(files: DataFrame, target: Landing) -> None:
    """Compact readable files into `target`, one line each, and quarantine unreadable ones there."""

    def write(entity: Entity, records: DataFrame) -> None:
        target.packed(entity).create(records)

    quarantine = Journal(target.spark, f"{target.folder}/quarantine", QUARANTINE_SCHEMA)
    with scratch.scope(target.spark):
        parsed = scratch.store(landed.parse_files(files))
        route_parsed_files(
            parsed, write, quarantine, "compaction", landed.IS_UNREADABLE
        )


def summarise_packed_files(landing: Landing) -> DataFrame:
    """Return record and key counts, height range and total gas for each bucket of packed files."""

    def read_records(entity: Entity) -> DataFrame:
        gas_sql = "gas" if entity is TRANSACTIONS else "gas_used AS gas"
        packed = landing.packed(entity).read_with_bucket()
        return packed.selectExpr(*entity.identity, "block_bucket", gas_sql)

    return summarise(
        union_all(map(read_records, ENTITIES)),
        ["entity", "block_bucket"],
        records="count(*)",
        distinct_keys="count(DISTINCT record_key)",
        first_number="min(block_number)",
        last_number="max(block_number)",
        gas_total=amounts.total("gas"),
    )


def export_tables(
    tables: Tables, target: Landing, compression: str = "gzip"
) -> DataFrame:
    """Write deduplicated rows to `target` in the landing format, and return the written documents.

    Loading the target folder restores the rows. Files contain many records, so both blocks of a
    fork are preserved although they share a `file_path`. Duplicates have the same height, so a
    single shuffle both co-locates them and range-partitions the rows for their buckets.

    `compression` is a Spark text compression codec, or "none". The loader supports all of them.
    """

    def export_entity(entity: Entity) -> DataFrame:
        packed = target.packed(entity)
        bucket_column = packed.buckets.column
        key_columns = [entity.height, entity.key]
        deduplicated = (
            tables[entity].repartitionByRange(*key_columns).dropDuplicates(key_columns)
        )
        documents = scratch.store(
            serialise_records(
                deduplicated, entity, f"{packed.buckets.expression} AS {bucket_column}"
            ),
            compression=RECORD_CODEC,
        )
        writer = documents.select("json_text", bucket_column).write.options(
            **_FAST_GZIP_OPTIONS
        )
        writer.partitionBy(bucket_column).text(packed.path, compression=compression)
        return documents.drop(bucket_column)

    with temporary_settings(target.spark, _UNSORTED_WRITES):
        return union_all(
            run_concurrently(
                target.spark, (partial(export_entity, entity) for entity in tables)
            )
        )
