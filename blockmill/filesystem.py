"""File system operations that Spark's readers and writers don't provide."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def get_scan_file_paths(scan_df: DataFrame) -> DataFrame:
    """Return the scan's input file URIs in a `value` column, reusing Spark's cached listing."""
    spark = scan_df.sparkSession
    array_seq = getattr(spark._jvm, "scala.collection.immutable.ArraySeq")
    paths = array_seq.unsafeWrapArray(scan_df._jdf.inputFiles())
    encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    return DataFrame(spark._jsparkSession.createDataset(paths, encoder).toDF(), spark)


class SharedPath:
    """A path on any file system accessible through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._text = path
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self._spark, f"{self._text}/{name}")

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def matches_any(self) -> bool:
        """Return whether any path matches this glob pattern."""
        return bool(self._fs.globStatus(self._path))

    def matches(self) -> list[SharedPath]:
        """Return the paths that match this glob pattern."""
        statuses = self._fs.globStatus(self._path) or []
        return [
            SharedPath(self._spark, status.getPath().toString()) for status in statuses
        ]

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves the same way on every cluster node."""
        return self._fs.makeQualified(self._path).toUri().toString()

    def names(self) -> list[str]:
        """Return the directory's sorted entry names, or an empty list if it doesn't exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def touch(self) -> None:
        """Create an empty marker file and any missing parent directories."""
        self._fs.create(self._path).close()

    def rename(self, target: SharedPath) -> None:
        """Rename the file to `target`, which must not already exist."""
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise OSError(f"Couldn't rename {self} to {target}")


class ManagedDirectory(SharedPath):
    """A directory created by this process. It is the only kind of path the library can delete."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(path)
        self.make_folder()

    def remove(self) -> None:
        self._fs.delete(self._path, True)

    def remove_on_exit(self) -> None:
        self._fs.deleteOnExit(self._path)
