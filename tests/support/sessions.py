"""Helpers for simulating cluster execution and inspecting query plans and metrics."""

import uuid
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from blockmill.session import temporary_settings

# Disable auto-broadcast joins and partition coalescing so that groups are spread across tasks.
FORCE_SHUFFLE_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "4",
}


@contextmanager
def spread_out(
    spark: SparkSession, more: Mapping[str, str] | None = None
) -> Iterator[None]:
    with temporary_settings(spark, {**FORCE_SHUFFLE_CONF, **(more or {})}):
        yield


@contextmanager
def bytes_moved(spark: SparkSession) -> Iterator[Counter]:
    """Yield task metrics, populated on exit: `shuffled` bytes, `returned` bytes and `rows_read`."""
    sc = spark.sparkContext
    job_tag = uuid.uuid4().hex
    metrics = Counter()
    sc.addJobTag(job_tag)
    try:
        yield metrics
    finally:
        sc.removeJobTag(job_tag)
    jvm_context = sc._jsc.sc()
    jvm_context.listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, jvm_context.statusTracker().getJobIdsForTag(job_tag))
    # Skipped stages may already have been evicted from the status store.
    for stage_id in filter(
        tracker.getStageInfo, {stage for job in jobs for stage in job.stageIds}
    ):
        stage = jvm_context.statusStore().lastStageAttempt(stage_id)
        metrics.update(shuffled=stage.shuffleWriteBytes(), returned=stage.resultSize())
        metrics.update(rows_read=stage.inputRecords())


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, which is final only once the DataFrame has been collected."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_scanned_rows(df: DataFrame) -> int:
    """Return the file scan's row count. `df` must already be collected and have no shuffle."""
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()
