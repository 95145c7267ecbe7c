"""An index for finding a key's candidate buckets without scanning the table."""

from dataclasses import dataclass
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockmill.filesystem import SharedPath
from blockmill.operators.frames import lookup_join, prevent_broadcast

_RUNS_PER_MERGE = 16
_MAX_FILTERED_KEYS = 2_000
# Spark pushes IN lists of up to ten values to Parquet as equality filters, longer ones as a range.
_VALUES_PER_LIST = 10
_PAGE_ROWS = 1_024
_FILE_ROWS = 500_000


@dataclass(frozen=True)
class KeyIndex:
    """A Parquet index of the hash and bucket of every value ever written to `column`.

    Each run of files is sorted by hash and uses small pages, so a small batch reads one page per
    key per run. Larger batches use a semi join on the hash. Entries are written before their rows
    and never deleted, so lookups may return false positives but never false negatives.
    """

    spark: SparkSession
    path: str
    column: str

    def exists(self) -> bool:
        return self._additions() > 0

    def add(self, df: DataFrame, bucket: str, count: int | None = None) -> None:
        """Write a sorted run. Every 16th compacts the previous 15, whose directories are reused.

        `df` is evaluated twice unless its row `count` is provided.
        """
        sequence_number = self._additions() + 1
        entries = df.selectExpr(self._digest, f"{bucket} AS bucket")
        level, slot = 0, sequence_number
        while slot % _RUNS_PER_MERGE == 0:
            entries = entries.union(self._runs(f"{level}-*"))
            count = None
            level, slot = level + 1, slot // _RUNS_PER_MERGE
        run_dir = SharedPath(
            self.spark, f"{self.path}/{level}-{slot % _RUNS_PER_MERGE}"
        )
        count = entries.count() if count is None else count
        writer = _deduplicate_and_sort(entries, count).write.mode("overwrite")
        writer.option("parquet.page.row.count.limit", _PAGE_ROWS).parquet(str(run_dir))
        (run_dir / f"_addition-{sequence_number}").touch()

    def matches(self, keys_df: DataFrame) -> DataFrame:
        """Return the `bucket` of each index entry whose hash matches a key in `keys_df`."""
        digests_df = keys_df.selectExpr(self._digest)
        entries = self._runs("*")
        digest_literals = [
            f"{digest}L"
            for (digest,) in digests_df.limit(_MAX_FILTERED_KEYS + 1).collect()
        ]
        if len(digest_literals) > _MAX_FILTERED_KEYS:
            matched_df = lookup_join(
                entries, prevent_broadcast(digests_df), ["digest"], "left_semi"
            )
            return matched_df.select("bucket")
        predicates = (
            f"digest IN ({', '.join(batch)})"
            for batch in batched(digest_literals, _VALUES_PER_LIST)
        )
        return entries.filter(" OR ".join(predicates) or "false").select("bucket")

    def _additions(self) -> int:
        marker_files = SharedPath(self.spark, f"{self.path}/*/_addition-*").matches()
        return max(
            (int(str(marker).rpartition("-")[2]) for marker in marker_files), default=0
        )

    def _runs(self, pattern: str) -> DataFrame:
        reader = self.spark.read.schema("digest bigint, bucket bigint")
        return reader.parquet(f"{self.path}/{pattern}")

    @property
    def _digest(self) -> str:
        return f"xxhash64(string({self.column})) AS digest"


def _deduplicate_and_sort(entries: DataFrame, count: int) -> DataFrame:
    """Deduplicate index entries, then range-partition and sort them by hash.

    Hashes are uniformly distributed, so equal-width ranges avoid the sampling `orderBy` requires.
    """
    num_partitions = count // _FILE_ROWS + 1
    partition_id = F.expr(
        f"int((shiftright(digest, 32) + {2**31}) * {num_partitions} div {2**32})"
    )
    return (
        entries.distinct()
        .repartitionById(num_partitions, partition_id)
        .sortWithinPartitions("digest")
    )
