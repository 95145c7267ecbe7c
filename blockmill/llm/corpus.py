"""Read a text corpus stored as a folder of Parquet tables named `<table>.parquet`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blockmill.session import configure

_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_for_text(spark: SparkSession) -> SparkSession:
    """Apply the session defaults for text jobs without overriding existing settings."""
    # Cap batches by bytes: the JVM and Python both hold a batch, and 10,000 texts can be any size.
    if spark.conf.get(_ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES, str(8 * 10**6))
    return configure(spark)


def assign_fold(num_folds: int, id_col: str = "doc_id") -> Column:
    """Return a document's zero-based fold: the CRC-32 of its id as a string, modulo `num_folds`."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % num_folds


class Corpus:
    """Reads the tables in a corpus folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = configure_for_text(spark)
        self.folder = folder

    def _read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{table}.parquet")

    @property
    def documents(self) -> DataFrame:
        """The documents table: `doc_id`, `text`, `lang`, `source` and `n_chars`."""
        return self._read("documents")

    @property
    def labels(self) -> DataFrame:
        """The labels table: `doc_id` and `toxic` (0 or 1) for human-annotated documents."""
        return self._read("labels")

    @property
    def embeddings(self) -> DataFrame:
        """The embeddings table: `vec_id` and `embedding` (an array of floats)."""
        return self._read("embeddings")
