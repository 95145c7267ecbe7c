"""Helpers for running vectorised code in Spark tasks, in chunks that fit in a Python worker."""

import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from blockmill import scratch
from blockmill.llm import arrays
from blockmill.operators.frames import lookup_join, get_shuffle_partitions
from blockmill.session import temporary_settings

Columns = Mapping[str, pa.Array | np.ndarray | list]

DOCUMENT_KEY = ("doc_id", "version")

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# A task that writes a single bucket never reaches this limit, so it skips the sort before writing.
_UNSORTED_WRITE_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "2"}


def quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def quoted_col(name: str) -> Column:
    """Return the column with this exact name, even if it contains dots."""
    return F.col(quote_identifier(name))


def with_document_key(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Select `text` and `DOCUMENT_KEY`, packing the rest into a `row` struct to avoid name clashes.

    `version` is a hash of the text, which distinguishes rows with the same ID but different text.
    """
    return docs.select(
        F.struct("*").withField(quote_identifier(text), F.lit(False)).alias("row"),
        quoted_col(doc_id).cast("long").alias("doc_id"),
        F.hash(quoted_col(text)).alias("version"),
        quoted_col(text).alias("text"),
    )


def join_document_results(docs: DataFrame, results: DataFrame, how: str) -> DataFrame:
    """Join the output of `with_document_key` to at most one result row per document.

    Uses a hash join to avoid sorting the texts.
    """
    return lookup_join(docs, results.hint("shuffle_hash"), DOCUMENT_KEY, how)


def restored(docs: DataFrame, updates: Mapping[str, Column]) -> DataFrame:
    """Unpack rows from `with_document_key`, setting the text and other columns from `updates`."""
    row = F.col("row")
    for name, value in updates.items():
        row = row.withField(quote_identifier(name), value)
    return docs.select(row.alias("row")).select("row.*")


def with_computed_columns(
    rows: DataFrame,
    kernel: Callable[..., Columns],
    inputs: Sequence[Column],
    schema: str,
    max_bytes: int = arrays.MAX_BATCH_BYTES,
) -> DataFrame:
    """Add the columns in `schema` by calling `kernel` with one Arrow array per input.

    Only the input columns are sent to Python, and they are chunked by the size of the first input.
    Existing columns with the same name as an output column are replaced.
    """
    result_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(result_type))

    @F.arrow_udf(result_type)
    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch.flatten()
            for chunk in arrays.portions(columns[0], max_bytes):
                result = kernel(*(column[chunk] for column in columns))
                values = [_as_array(result[field.name], field.type) for field in fields]
                yield pa.StructArray.from_arrays(values, fields=fields)

    input_struct = F.struct(
        *(column.alias(f"input_{i}") for i, column in enumerate(inputs))
    )
    # Wrap the UDF in explode() so a filter on its result can't make Spark evaluate it twice.
    combined = rows.select(
        F.struct("*").alias("old"), F.explode(F.array(compute(input_struct)))
    )
    output_names = {name.lower() for name in result_type.names}
    if all(name.lower() in output_names for name in rows.columns):
        return combined.select("col.*")
    passthrough_fields = F.col("old").dropFields(*result_type.names)
    return combined.withColumn("old", passthrough_fields).select("old.*", "col.*")


def _as_array(values: pa.Array | np.ndarray | list, kind: pa.DataType) -> pa.Array:
    return values.cast(kind) if isinstance(values, pa.Array) else pa.array(values, kind)


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    kernel: Callable[[pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    """Apply `kernel` to each group. Groups must be bounded in size, with non-null integer keys.

    Unlike `applyInArrow`, this sends many small groups to Python in one batch.
    """
    result_schema = pa.schema(to_arrow_type(StructType.fromDDL(schema)))

    def apply_kernel(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for groups in _iter_complete_groups(batches, keys):
            results = [
                pa.RecordBatch.from_pydict(kernel(group), result_schema)
                for group in groups
            ]
            yield from pa.Table.from_batches(
                results, result_schema
            ).combine_chunks().to_batches()

    partitioned = rows.repartition(get_shuffle_partitions(rows), *keys)
    return partitioned.sortWithinPartitions(*keys).mapInArrow(apply_kernel, schema)


def _iter_complete_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[list[pa.RecordBatch]]:
    """Yield the complete groups in each sorted batch, carrying its last group over to the next."""
    pending_group = None
    for batch in batches:
        if pending_group is not None:
            batch = pa.concat_batches([pending_group, batch])
        key_values = np.stack([batch[key].to_numpy() for key in keys])
        boundaries = [
            0,
            *np.flatnonzero((key_values[:, 1:] != key_values[:, :-1]).any(axis=0)) + 1,
        ]
        yield [batch[start:end] for start, end in zip(boundaries, boundaries[1:])]
        pending_group = batch[boundaries[-1] :]
    if pending_group is not None and pending_group.num_rows:
        yield [pending_group]


def store(rows: DataFrame) -> DataFrame:
    """Materialise a DataFrame in shared scratch storage and free its shuffle files immediately."""
    with temporary_settings(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return scratch.store(rows)


def store_bucketed(rows: DataFrame, key: str) -> DataFrame:
    """Like `store`, but bucketed so that a join on `key` only shuffles the other side.

    Writes one bucket per shuffle partition. Spark only reads bucketing metadata from the catalog,
    so the table is registered there until it has been loaded.
    """
    spark = rows.sparkSession
    num_buckets = get_shuffle_partitions(rows)
    name = f"blockmill_{uuid.uuid4().hex}"
    path = scratch.new_path(spark, "bucketed")
    writer = rows.repartition(num_buckets, key).write.bucketBy(num_buckets, key)
    try:
        with temporary_settings(spark, _SHUFFLE_CLEANUP_CONF | _UNSORTED_WRITE_CONF):
            writer.saveAsTable(name, format="parquet", path=path)
        return spark.table(name)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def store_and_clean_up(
    spark: SparkSession, steps: Callable[[], DataFrame]
) -> DataFrame:
    """Materialise the result of `steps` and delete the intermediate tables it created."""
    path = scratch.new_path(spark, "outcome")
    with scratch.scope(spark), temporary_settings(spark, _SHUFFLE_CLEANUP_CONF):
        result = steps()
        result.write.parquet(path)
    return spark.read.schema(result.schema).parquet(path)
