"""Intermediate tables in the cluster's shared checkpoint directory.

A materialised table survives executor loss, truncates the lineage of iterative jobs, and gives the
optimiser accurate size statistics. Each application uses one directory, which is removed on exit.
"""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from blockmill.filesystem import ManagedDirectory

_WRITE_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
    # Small row groups let the next job split a file across multiple tasks.
    "parquet.block.size": str(32 * 2**20),
}

_application_folders: dict[str, str] = {}
_application_folders_lock = threading.Lock()
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="blockmill-"))
    return sc.getCheckpointDir()


def _get_application_folder(spark: SparkSession) -> str:
    app_id = spark.sparkContext.applicationId
    with _application_folders_lock:
        if app_id not in _application_folders:
            app_dir = ManagedDirectory(
                spark, f"{get_shared_folder(spark)}/blockmill-{uuid.uuid4().hex}"
            )
            app_dir.remove_on_exit()
            _application_folders[app_id] = str(app_dir)
        return _application_folders[app_id]


def new_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the scratch directory."""
    return f"{_scope_folder.get() or _get_application_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scope(spark: SparkSession) -> Iterator[None]:
    """Delete this context's scratch data on exit so it doesn't accumulate in long-running jobs."""
    scope_dir = ManagedDirectory(spark, new_path(spark, "scope"))
    token = _scope_folder.set(str(scope_dir))
    try:
        yield
    finally:
        _scope_folder.reset(token)
        scope_dir.remove()


def store(
    df: DataFrame, reader: SparkSession | None = None, **options: str
) -> DataFrame:
    """Materialise `df` as Parquet and read it back, using the `reader` session if provided.

    `options` are passed to the Parquet writer.
    """
    path = new_path(df.sparkSession, "table")
    _write(df, path, **options)
    return (reader or df.sparkSession).read.schema(df.schema).parquet(path)


def store_and_observe(
    df: DataFrame, agg_expr: str, **options: str
) -> tuple[DataFrame, Any]:
    """Materialise `df` like `store` and evaluate a SQL aggregate in the same pass."""
    path = new_path(df.sparkSession, "table")
    metric = write_and_observe(df, path, agg_expr, **options)
    return df.sparkSession.read.schema(df.schema).parquet(path), metric


def write_and_observe(df: DataFrame, path: str, agg_expr: str, **options: str) -> Any:
    """Write `df` to a new Parquet directory and return the value of a SQL aggregate over it."""
    observation = Observation()
    _write(df.observe(observation, F.expr(f"{agg_expr} AS value")), path, **options)
    return observation.get["value"]


def _write(df: DataFrame, path: str, **options: str) -> None:
    df.write.options(**_WRITE_OPTIONS | options).parquet(path)
