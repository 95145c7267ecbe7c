"""Partitioned Parquet tables that support overwrite, append and upsert."""

from __future__ import annotations

import secrets
import uuid
from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from blockmill import scratch
from blockmill.entities import ARRIVAL_ORDER_COLUMN
from blockmill.filesystem import ManagedDirectory, SharedPath
from blockmill.functions import times
from blockmill.operators.frames import (
    empty_frame,
    get_latest_per_key,
    lookup_join,
    prevent_broadcast,
    union_all,
)
from blockmill.sinks.key_index import KeyIndex

HEIGHTS_PER_BUCKET = 100_000
HEIGHT_BUCKET = "block_bucket"
# Records are mostly random hex digits, which zstd compresses by half and Snappy can't compress.
RECORD_CODEC = "zstd"

# Above this many buckets, listing the whole table is faster than resolving each bucket's path.
_MAX_EXPLICIT_PATHS = 500


@dataclass(frozen=True)
class BucketSpec:
    """A partition `column` derived from the `source` column by a non-decreasing SQL `template`."""

    column: str
    source: str
    template: str

    @classmethod
    def by_height(
        cls, source: str, heights_per_bucket: int = HEIGHTS_PER_BUCKET
    ) -> BucketSpec:
        """Partition by fixed-size height ranges. Rows with a null height go to bucket -1."""
        return cls(
            HEIGHT_BUCKET, source, f"coalesce(({{}}) div {heights_per_bucket}, -1)"
        )

    @classmethod
    def by_time(cls, source: str, days: int) -> BucketSpec:
        """Partition by periods of `days` days. Rows with a null timestamp go to bucket -1."""
        period = times.period_number("{}", days * times.SECONDS_PER_DAY)
        return cls("time_bucket", source, f"coalesce({period}, -1)")

    @property
    def expression(self) -> str:
        return self.template.format(self.source)

    @property
    def collected(self) -> str:
        """SQL aggregate that collects the distinct buckets of the input rows."""
        return f"collect_set({self.expression})"


class KeyLocation(NamedTuple):
    """The source column values (`places`) and buckets (`holding`) where keys are stored."""

    places: DataFrame
    holding: set[int]


@dataclass(frozen=True)
class BucketedTable:
    """A plain Parquet table with one directory per bucket and files sorted by `sort_by`.

    Writes rewrite only the buckets with deleted or replaced rows, and append files to the others.
    Keys that don't determine their bucket are looked up in a lazily built `KeyIndex`.

    Only one job may use a table at a time, and it first recovers any commit that an earlier job
    left incomplete. Concurrent jobs may only call `peek`.
    """

    spark: SparkSession
    path: str
    schema: str
    buckets: BucketSpec
    sort_by: Sequence[str] = ()

    def peek(self, bounds: tuple[int, int] | None = None) -> DataFrame:
        """Read the current rows without recovery. Never writes, so it can't disturb a writer.

        `bounds` is an inclusive range of the source column; buckets outside it are pruned.
        """
        if not SharedPath(self.spark, self.path).exists():
            return empty_frame(self.spark, self.schema)
        df = self._load(self.spark.read, self.path)
        spec = self.buckets
        if bounds:
            min_bucket, max_bucket = (
                F.expr(spec.template.format(bound)) for bound in bounds
            )
            df = df.filter(F.col(spec.column).between(min_bucket, max_bucket))
            df = df.filter(F.col(spec.source).between(*bounds))
        return df.drop(spec.column)

    def read(self, buckets: Collection[int] | None = None) -> DataFrame:
        """Read the table, or only the given buckets. A missing table reads as empty."""
        return self.read_with_bucket(buckets).drop(self.buckets.column)

    def read_from(self, lower_bound: int | str) -> DataFrame:
        """Read rows whose source column is at least a SQL constant, pruning earlier buckets."""
        spec = self.buckets
        return (
            self.read_with_bucket()
            .filter(f"{spec.column} >= {spec.template.format(lower_bound)}")
            .filter(f"{spec.source} >= {lower_bound}")
            .drop(spec.column)
        )

    def locate(self, keys_df: DataFrame) -> KeyLocation:
        """Find the source column values and buckets where the keys are stored.

        These are far fewer and smaller than the keys, so they can filter full rows without a
        shuffle. Only hashes are compared, so false positives are possible but false negatives aren't.
        """
        source_col = self.buckets.source
        bucket_col = self.buckets.column
        key_hash = f"xxhash64({', '.join(f'string({key})' for key in keys_df.columns)}) AS _digest"
        search_buckets = self._buckets_to_search(keys_df)
        entries = self.read_with_bucket(search_buckets).selectExpr(
            key_hash, source_col, bucket_col
        )
        if not search_buckets:
            return KeyLocation(entries.select(source_col), set())
        hashes_df = prevent_broadcast(keys_df.selectExpr(key_hash))
        matches = _join_keys(entries, hashes_df, "left_semi").drop("_digest")
        values, buckets = scratch.store_and_observe(
            matches.distinct(), f"collect_set({bucket_col})"
        )
        return KeyLocation(values.select(source_col), set(buckets))

    def read_matching(
        self, keys_df: DataFrame, location: KeyLocation | None = None
    ) -> DataFrame:
        """Read rows matching the distinct, materialised `keys_df`, reusing `location` if given."""
        source_values, matched_buckets = location or self.locate(keys_df)
        candidates_df = _join_keys(
            self.read(matched_buckets), source_values, "left_semi"
        )
        return _join_keys(candidates_df, prevent_broadcast(keys_df), "left_semi")

    def read_with_bucket(self, buckets: Collection[int] | None = None) -> DataFrame:
        """Like `read`, but include the partition column."""
        bucket_col = self.buckets.column
        bucket_ids = ",".join(map(str, buckets or ()))
        use_glob = buckets is not None and len(buckets) <= _MAX_EXPLICIT_PATHS
        scan_path = (
            f"{self.path}/{bucket_col}={{{bucket_ids}}}" if use_glob else self.path
        )
        if not (self._open() and SharedPath(self.spark, scan_path).matches_any()):
            return empty_frame(self.spark, f"{self.schema}, {bucket_col} bigint")
        df = self._load(self.spark.read.option("basePath", self.path), scan_path)
        return df if buckets is None else df.filter(f"{bucket_col} IN ({bucket_ids})")

    def buckets_of(self, df: DataFrame) -> set[int]:
        """Collect the distinct buckets of `df`: at most one value per table partition."""
        return _collect_distinct_values(df, self.buckets.expression)

    def create(self, df: DataFrame) -> None:
        """Write a new table. Fails if its directory exists."""
        self._save(df, "errorifexists")

    def overwrite(self, df: DataFrame) -> None:
        """Replace the whole table. The old one stays readable until the new one is written."""
        if self._open():
            self._change(df, replaced=self._bucket_folders(), extended=None)
        else:
            self.create(df)

    def overwrite_buckets(self, buckets: set[int], df: DataFrame) -> None:
        """Overwrite `buckets` with `df`, which may be derived from the table itself."""
        self._change(df, replaced=buckets, extended=set())

    def append(self, df: DataFrame) -> None:
        self._index(df)
        self._add_files(df)

    def append_new(self, df: DataFrame, key_cols: list[str]) -> set[int]:
        """Insert one row for each key not yet in its bucket, and return the buckets of `df`.

        Rows with the same key must be exact duplicates.
        """
        buckets = self.buckets_of(df)
        deduplicated_df = df.dropDuplicates(key_cols)
        # Buckets are much larger than a batch, so filter them to its keys to avoid shuffling them.
        existing_df = _join_keys(
            self.read(buckets), deduplicated_df.select(key_cols), "left_semi"
        )
        self.append(deduplicated_df.join(existing_df, key_cols, "left_anti"))
        return buckets

    def replace(self, keys_df: DataFrame, df: DataFrame | None = None) -> None:
        """Delete existing rows that match the distinct keys in `keys_df`, and insert `df`.

        If nothing matches, `df` is appended and no bucket is rewritten. Otherwise, existing rows
        are shuffled only if they share a height or timestamp with a match. Both DataFrames are read
        more than once, so materialise them first.
        """
        with scratch.scope(self.spark):
            matched_buckets, colocated_df, passthrough_df = self._survivors(keys_df)
            if matched_buckets and df is None:
                self._change(colocated_df, matched_buckets, set(), passthrough_df)
            elif matched_buckets:
                merged_df = colocated_df.unionByName(self._conform(df))
                self._change(
                    merged_df, matched_buckets, self.buckets_of(df), passthrough_df
                )
            elif df is not None:
                self.append(df)

    def replace_within(
        self, buckets: set[int], keys_df: DataFrame, df: DataFrame
    ) -> None:
        """Like `replace`, but skip the key lookup. All matches and `df` must be in `buckets`."""
        if buckets:
            self._exchange(buckets, keys_df, set(), df)

    def upsert(
        self, df: DataFrame, key: str, location: KeyLocation | None = None
    ) -> None:
        """Upsert the latest incoming row per key, replacing all existing rows with that key.

        The change is applied as a single commit. Pass `location` to skip the key lookup if the
        table hasn't changed since the keys were located.
        """
        incoming, target_buckets, row_count = self._store_last_arrivals(df, key)
        if target_buckets:
            replaced, colocated_df, passthrough_df = self._survivors(
                incoming.select(key), location
            )
            self._index(incoming, row_count)
            self._change(
                union_all([passthrough_df, colocated_df, incoming]),
                replaced,
                target_buckets,
                indexed=True,
            )

    def keep_latest(self, df: DataFrame, key: str) -> None:
        """Merge `df` into the table, keeping the latest row per key by arrival order, at any height.

        Calls are idempotent and order-independent. Only buckets that have contained one of the keys
        are read, and only those with a stale row are rewritten.
        """
        if not self._open():
            self.append(
                get_latest_per_key(self._conform(df), [key], ARRIVAL_ORDER_COLUMN)
            )
            return
        incoming, target_buckets, row_count = self._store_last_arrivals(df, key)
        if not target_buckets:
            return
        is_bucket_key = key == self.buckets.source
        search_buckets = (
            target_buckets
            if is_bucket_key
            else self._buckets_to_search(incoming.select(key))
        )
        # Existing rows stay in their buckets, so only incoming rows need index entries.
        self._index(incoming, row_count)
        if not search_buckets:
            self._add_files(incoming)
            return
        arrival_order = incoming.selectExpr(key, f"{ARRIVAL_ORDER_COLUMN} AS offered")
        conflicts, stale_buckets = scratch.store_and_observe(
            lookup_join(
                self.read_with_bucket(search_buckets), arrival_order, [key], "inner"
            ).selectExpr(
                key,
                self.buckets.column,
                f"({ARRIVAL_ORDER_COLUMN} >= offered) IS TRUE AS stands",
            ),
            f"collect_set(IF(stands, NULL, {self.buckets.column}))",
        )
        upserts = incoming.join(
            conflicts.filter("stands").select(key).distinct(), key, "left_anti"
        )
        if stale_buckets:
            self._exchange(
                set(stale_buckets),
                upserts.select(key),
                target_buckets,
                upserts,
                indexed=True,
            )
        else:
            self._add_files(upserts)

    def merge_small_files(
        self, max_files: int = 16, min_file_bytes: int = 16 * 2**20
    ) -> set[int]:
        """Compact and sort the buckets with more than `max_files` small files, and return them."""
        bucket_col = self.buckets.column
        if not self._open():
            return set()
        small_files_df = self.read_with_bucket().filter(
            f"_metadata.file_size < {min_file_bytes}"
        )
        counts = (
            small_files_df.select(bucket_col, "_metadata.file_name")
            .distinct()
            .groupBy(bucket_col)
            .count()
        )
        if buckets_to_compact := _collect_distinct_values(
            counts.filter(f"count > {max_files}"), bucket_col
        ):
            self.overwrite_buckets(buckets_to_compact, self.read(buckets_to_compact))
        return buckets_to_compact

    def _conform(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(*StructType.fromDDL(self.schema).names)

    def _store_last_arrivals(
        self, df: DataFrame, key: str
    ) -> tuple[DataFrame, set[int], int]:
        """Materialise the latest row per key, and return the rows, their buckets and their count."""
        latest_df = get_latest_per_key(self._conform(df), [key], ARRIVAL_ORDER_COLUMN)
        metrics_sql = (
            f"struct({self.buckets.collected} AS buckets, count(*) AS row_count)"
        )
        materialised_df, (buckets, row_count) = scratch.store_and_observe(
            latest_df, metrics_sql
        )
        return materialised_df, set(buckets), row_count

    def _buckets_to_search(self, keys_df: DataFrame) -> set[int]:
        """Derive candidate buckets from the keys if possible, or else look them up in an index."""
        if not self._open():
            return set()
        if self.buckets.source in keys_df.columns:
            return self.buckets_of(keys_df)
        index = self._key_index(keys_df.columns[0])
        if not index.exists():
            index.add(self.read_with_bucket(), self.buckets.column)
        return _collect_distinct_values(index.matches(keys_df), "bucket")

    def _survivors(
        self, keys_df: DataFrame, location: KeyLocation | None = None
    ) -> tuple[set[int], DataFrame, DataFrame]:
        """Return the buckets containing the keys, and their unmatched rows in two DataFrames.

        The first has the rows that share a source column value with a match; the second, the rest.
        """
        values, buckets = location or self.locate(keys_df)
        existing_df = self.read(buckets)
        candidates_df, passthrough_df = (
            _join_keys(existing_df, values, how) for how in ("left_semi", "left_anti")
        )
        return (
            buckets,
            _join_keys(candidates_df, prevent_broadcast(keys_df), "left_anti"),
            passthrough_df,
        )

    def _key_index(self, column: str) -> KeyIndex:
        return KeyIndex(self.spark, f"{self.path}/_indexes/{column}", column)

    def _index(self, df: DataFrame, row_count: int | None = None) -> None:
        """Add rows that are about to be written to every index of the table."""
        columns = SharedPath(self.spark, f"{self.path}/_indexes").names()
        for index in filter(KeyIndex.exists, map(self._key_index, columns)):
            index.add(df, self.buckets.expression, row_count)

    def _exchange(
        self,
        replaced: set[int],
        keys_df: DataFrame,
        extended: set[int],
        df: DataFrame,
        indexed: bool = False,
    ) -> None:
        unmatched_df = _join_keys(self.read(replaced), keys_df, "left_anti")
        self._change(
            unmatched_df.unionByName(self._conform(df)),
            replaced,
            extended,
            indexed=indexed,
        )

    def _change(
        self,
        df: DataFrame,
        replaced: set[int],
        extended: set[int] | None,
        passthrough_df: DataFrame | None = None,
        indexed: bool = False,
    ) -> None:
        """Commit `df`, overwriting `replaced` buckets and appending to `extended` (any if None).

        `passthrough_df` has extra rows that stay in their buckets and need no shuffle or indexing.
        `indexed` means that the table's indexes already have an entry for every row of `df`.

        Spark swaps partition directories one at a time, so an interruption could lose one. Rows are
        therefore staged in their final layout and marked ready first, so publishing can be retried.
        """
        staging_dir = ManagedDirectory(
            self.spark, f"{self.path}/_changes/{uuid.uuid4().hex}"
        )
        staging_table = replace(self, path=f"{staging_dir}/rows")
        try:
            if passthrough_df is None:
                staging_table.create(df)
            else:
                staging_table._add_files(df)
            if not indexed:
                self._index(staging_table.peek())
            if passthrough_df is not None:
                staging_table._write(self._with_bucket(passthrough_df), "append")
            if (
                extended is not None
                and not staging_table._bucket_folders() <= replaced | extended
            ):
                raise ValueError(
                    f"{self.path} was written with buckets of another size"
                )
        except Exception:
            staging_dir.remove()
            raise
        for bucket in replaced & self._bucket_folders():
            (staging_dir / f"replaced/{bucket}").touch()
        ready_marker = ManagedDirectory(self.spark, f"{staging_dir}/ready")
        self._publish(staging_dir)
        ready_marker.remove()
        staging_dir.remove()

    def _publish(self, staging_dir: SharedPath) -> None:
        """Overwrite replaced buckets with Spark, and move the other staged files into place."""
        staging_table = replace(self, path=f"{staging_dir}/rows")
        staged = staging_table._bucket_folders()
        replaced = set(map(int, (staging_dir / "replaced").names()))
        if staged & replaced:
            self._write(staging_table.read_with_bucket(staged & replaced), "overwrite")
        for bucket in replaced - staged:
            empty_df = empty_frame(self.spark, self.schema)
            self._writer(empty_df).mode("overwrite").save(self._folder(bucket))
        for bucket in staged - replaced:
            source, target = (
                SharedPath(self.spark, table._folder(bucket))
                for table in (staging_table, self)
            )
            target.make_folder()
            for name in source.names():
                (source / name).rename(target / name)

    def _bucket_folders(self) -> set[int]:
        return set(list_buckets(SharedPath(self.spark, self.path), self.buckets.column))

    def _folder(self, bucket: int) -> str:
        return f"{self.path}/{self.buckets.column}={bucket}"

    def _open(self) -> bool:
        """Recover any interrupted commit, and return whether the table exists."""
        staging_root = SharedPath(self.spark, f"{self.path}/_changes")
        for commit_id in staging_root.names():
            markers = (staging_root / commit_id).names()
            if "ready" in markers and "published" not in markers:
                self._publish(staging_root / commit_id)
                (staging_root / commit_id / "published").touch()
        return SharedPath(self.spark, self.path).exists()

    def _with_bucket(self, df: DataFrame) -> DataFrame:
        spec = self.buckets
        return self._conform(df).selectExpr("*", f"{spec.expression} AS {spec.column}")

    def _add_files(self, df: DataFrame) -> None:
        """Append individually sorted files. Range partitioning would have to sample every batch."""
        self._write(
            self._with_bucket(df).hint("rebalance", self.buckets.column), "append"
        )

    def _save(self, df: DataFrame, mode: str) -> None:
        df = self._with_bucket(df)
        bucket_col = self.buckets.column
        if self.sort_by:
            # The input partition ID breaks ties, so even duplicate rows can be spread across tasks.
            df = (
                df.withColumn("_origin", F.spark_partition_id())
                .repartitionByRange(bucket_col, *self.sort_by, "_origin")
                .drop("_origin")
            )
        else:
            df = df.hint("rebalance", bucket_col)
        self._write(df, mode)

    def _write(self, df: DataFrame, mode: str) -> None:
        """Sort within partitions and write. Dynamic overwrite only replaces buckets in `df`."""
        bucket_col = self.buckets.column
        options = {
            "partitionOverwriteMode": "dynamic",
            # With the shared default attempt ID, this job would also commit a killed job's output.
            "mapreduce.job.application.attempt.id": secrets.randbits(31),
        }
        writer = self._writer(df.sortWithinPartitions(bucket_col, *self.sort_by))
        writer.options(**options).partitionBy(bucket_col).mode(mode).save(self.path)

    def _load(self, reader: DataFrameReader, scan_path: str) -> DataFrame:
        return reader.schema(f"{self.schema}, {self.buckets.column} bigint").parquet(
            scan_path
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write.format("parquet").option("compression", RECORD_CODEC)


def list_buckets(table_path: SharedPath, column: str = HEIGHT_BUCKET) -> list[int]:
    """List the buckets that have a partition directory, in ascending order."""
    name_parts = (name.partition("=") for name in table_path.names())
    return sorted(int(value) for key, _, value in name_parts if key == column)


def _join_keys(df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    return lookup_join(df, keys_df, keys_df.columns, how, match_nulls=True)


def _collect_distinct_values(df: DataFrame, expression: str) -> set[int]:
    return {value for (value,) in df.selectExpr(expression).distinct().collect()}


def write_sorted(df: DataFrame, path: str, sort_by: Sequence[str]) -> DataFrame:
    """Write a new table, bucketed by the height in the first sort column, and read it back."""
    spec = BucketSpec.by_height(sort_by[0])
    table = BucketedTable(df.sparkSession, path, df.schema.toDDL(), spec, sort_by)
    table.create(df)
    return table.read()
