"""Job audit records, such as rejected heights, quarantined files and test results."""

from dataclasses import dataclass
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from blockmill.filesystem import SharedPath
from blockmill.operators.frames import empty_frame


@dataclass(frozen=True)
class Journal:
    """A Parquet table partitioned by `entry`, so that rerunning a step is idempotent."""

    spark: SparkSession
    path: str
    schema: str

    def write(self, entry: str, df: DataFrame) -> None:
        """Overwrite the partition for `entry` with `df`."""
        # Audit records are sparse; without rebalancing, every input task would write a small file.
        df.hint("rebalance").write.mode("overwrite").parquet(self._entry_path(entry))

    def read_entry(self, entry: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self._entry_path(entry))

    def read(self) -> DataFrame:
        """Read all entries, including the `entry` partition column."""
        schema = f"{self.schema}, entry string"
        if not SharedPath(self.spark, self.path).exists():
            return empty_frame(self.spark, schema)
        return self.spark.read.schema(schema).parquet(self.path)

    def _entry_path(self, entry: str) -> str:
        return f"{self.path}/entry={quote(entry, safe='')}"
