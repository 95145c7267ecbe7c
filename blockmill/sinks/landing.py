"""The landing zone: typed records stored as JSON in `blocks/`, `transactions/` and `receipts/`."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from blockmill.entities import ARRIVAL_ORDER_COLUMN, RECEIPTS, Entity, FieldKind
from blockmill.filesystem import SharedPath
from blockmill.functions import documents
from blockmill.ingest.faults import VALIDATION_ERRORS_SCHEMA
from blockmill.operators.frames import compute_once, get_latest_per_key
from blockmill.sinks.journal import Journal
from blockmill.sinks.record_files import FileWriter
from blockmill.sinks.table import HEIGHTS_PER_BUCKET, BucketedTable, BucketSpec
from blockmill.sources import files, record_text

REJECT_SCHEMA = (
    "run_id bigint, requested_number bigint, stage string, reason string, block_body string, "
    f"block_error string, receipts_body string, receipts_error string, faults {VALIDATION_ERRORS_SCHEMA}"
)

# The landing format uses explicit nulls and UTC timestamps like "2024-03-01T09:30:00Z".
_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ssXXX",
    "timeZone": "UTC",
}
_JSON_OPTIONS_SQL = ", ".join(
    f'"{key}", "{value}"' for key, value in _JSON_OPTIONS.items()
)


def record_json_sql(entity: Entity, *extra_columns: str) -> str:
    """Build a SQL expression that serialises a typed row and `extra_columns` to compact JSON.

    Logs are embedded verbatim, without quoting.
    """
    struct_fields = [
        f"'{field.landed}', {'NULL' if field.kind is FieldKind.LOG_LIST else field.column}"
        for field in entity.fields
    ]
    struct_fields += [f"'{column}', {column}" for column in extra_columns]
    json_expr = (
        f"to_json(named_struct({', '.join(struct_fields)}), map({_JSON_OPTIONS_SQL}))"
    )
    for field in entity.fields:
        if field.kind is FieldKind.LOG_LIST:
            # Quotes inside string values are escaped, so this can only match the JSON key itself.
            field_prefix = f',"{field.landed}":'
            logs_expr = (
                f"coalesce(concat('[', array_join({field.column}, ','), ']'), 'null')"
            )
            json_expr = f"replace({json_expr}, '{field_prefix}null', concat('{field_prefix}', {logs_expr}))"
    return json_expr


def serialise_records(df: DataFrame, entity: Entity, *extra_columns: str) -> DataFrame:
    """Return `entity`, `record_key`, landing `file_path`, `json_text` and `extra_columns` per row."""
    return df.selectExpr(
        f"'{entity.name}' AS entity",
        f"{entity.key} AS record_key",
        f"concat('{entity.name}/{entity.file_prefix}', {entity.landing_key}, '.json') AS file_path",
        f"{record_json_sql(entity)} AS json_text",
        *extra_columns,
    )


@dataclass(frozen=True, kw_only=True)
class PackedRecords(BucketedTable):
    """An entity's records stored as JSON Lines files, partitioned by height range."""

    entity: Entity

    @property
    def _members(self) -> str:
        fields = (
            f"`{field.landed}` {'array<variant>' if field.kind is FieldKind.LOG_LIST else field.sql_type}"
            for field in self.entity.fields
        )
        return f"{', '.join(fields)}, {ARRIVAL_ORDER_COLUMN} array<bigint>"

    def _load(self, reader: DataFrameReader, path_glob: str) -> DataFrame:
        records_df = self._parse(reader.option("pathGlobFilter", "part-*"), path_glob)
        return records_df.toDF(
            *self.entity.columns, ARRIVAL_ORDER_COLUMN, self.buckets.column
        )

    def _parse(self, reader: DataFrameReader, path_glob: str) -> DataFrame:
        reader = reader.options(mode="FAILFAST", **_JSON_OPTIONS)
        return reader.schema(f"{self._members}, {self.buckets.column} bigint").json(
            path_glob
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        column_mapping = {field.column: field.landed for field in self.entity.fields}
        return (
            df.withColumnsRenamed(column_mapping)
            .write.format("json")
            .options(**_JSON_OPTIONS)
        )


class PackedReceipts(PackedRecords):
    """Receipts read and written as text, since Spark's JSON source alters some numbers in logs."""

    def _parse(self, reader: DataFrameReader, path_glob: str) -> DataFrame:
        bucket_column = self.buckets.column
        lines_df = reader.schema(f"value string, {bucket_column} bigint").text(
            path_glob
        )
        record_expr = f"from_json(value, '{self._members}', map('mode', 'FAILFAST', {_JSON_OPTIONS_SQL}))"
        logs_expr = F.expr(record_text.log_texts_sql("logs", "value"))
        parsed_df = compute_once(lines_df, record=record_expr).select(
            "record.*", bucket_column, "value"
        )
        return parsed_df.withColumn("logs", logs_expr).drop("value")

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        # Write non-JSON logs as JSON strings, and replace line breaks to keep one record per line.
        is_json = f"{documents.parse_document('log')} IS NOT NULL"
        single_line_expr = r"replace(replace(log, '\n', ' '), '\r', ' ')"
        logs_expr = f"transform(logs, log -> IF({is_json}, {single_line_expr}, to_json(log::variant)))"
        lines_df = df.withColumn("logs", F.expr(logs_expr)).withColumn(
            "line", F.expr(record_json_sql(self.entity, ARRIVAL_ORDER_COLUMN))
        )
        return lines_df.drop(*self.entity.columns, ARRIVAL_ORDER_COLUMN).write.format(
            "text"
        )

    def _write(self, df: DataFrame, mode: str) -> None:
        super()._write(df, mode)
        for file in SharedPath(self.spark, f"{self.path}/*=*/part-*.txt").matches():
            file.rename(
                SharedPath(self.spark, f"{str(file).removesuffix('.txt')}.json")
            )


@dataclass(frozen=True)
class Landing:
    """A landing zone with one record per block number, transaction hash or receipt transaction hash.

    Records are packed into large files by default. `file_per_record` instead writes
    `block_<number>.json`, `tx_<hash>.json` and `receipt_<hash>.json`, which only suits small height
    ranges. These files are overwritten by the next job that writes the same key, so don't mix
    layouts in one directory.
    """

    spark: SparkSession
    folder: str
    file_per_record: bool = False
    heights_per_bucket: int = HEIGHTS_PER_BUCKET

    @property
    def rejects(self) -> Journal:
        """The journal of rejected heights, with their response bodies and errors."""
        return Journal(self.spark, f"{self.folder}/rejected_heights", REJECT_SCHEMA)

    def packed(self, entity: Entity) -> PackedRecords:
        table_cls = PackedReceipts if entity is RECEIPTS else PackedRecords
        return table_cls(
            self.spark,
            f"{self.folder}/{entity.name}",
            f"{entity.schema}, {ARRIVAL_ORDER_COLUMN} array<bigint>",
            BucketSpec.by_height(entity.height, self.heights_per_bucket),
            entity=entity,
        )

    def write(self, entity: Entity, records_df: DataFrame) -> None:
        """Upsert typed records, keeping the latest arrival per key. Other keys are unchanged."""
        if not self.file_per_record:
            self.packed(entity).keep_latest(records_df, entity.landing_key)
            return
        # Keys from the node are unvalidated, so hash any that aren't safe to use in a file name.
        key = f"string({entity.landing_key})"
        safe_key = rf"IF({key} RLIKE r'^\w{{0,200}}\z', {key}, concat('sha256-', sha2({key}, 256)))"
        files_df = get_latest_per_key(
            records_df, [entity.landing_key], ARRIVAL_ORDER_COLUMN
        ).selectExpr(
            f"concat('{entity.file_prefix}', {safe_key}, '.json') AS file_name",
            f"{record_json_sql(entity)} AS json_text",
        )
        entity_dir = SharedPath(self.spark, f"{self.folder}/{entity.name}")
        files_df.foreachPartition(FileWriter(entity_dir.uri()))

    def read(self, entity: Entity) -> DataFrame:
        """Read an entity's landing records using its declared schema."""
        if self.file_per_record:
            return files.scan_records(self.files(), entity)
        return self.packed(entity).peek()

    def files(self) -> DataFrame:
        """Read the raw text of landing files in either layout, as input to a warehouse load."""
        return files.read_folder(self.spark, self.folder)
