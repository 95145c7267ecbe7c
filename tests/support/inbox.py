"""Helpers for feeding a streaming query one input file at a time."""

from collections.abc import Callable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from blockmill.streaming.runner import StreamSettings, watch_parquet
from tests.support import chain
from tests.support.comparing import assert_same_table


class Inbox:
    """Manages the source directories and checkpoint of a streaming job under test."""

    def __init__(self, spark: SparkSession, folder: Path):
        self.spark, self.folder = spark, folder
        self.settings = StreamSettings(str(folder / "checkpoint"))

    def stream(self, table: str) -> DataFrame:
        (self.folder / table).mkdir(exist_ok=True)
        return watch_parquet(self.spark, str(self.folder / table), chain.SCHEMAS[table])

    def deliver(
        self, table: str, rows: list[dict], start_query: Callable[[], StreamingQuery]
    ) -> None:
        (self.folder / table).mkdir(exist_ok=True)
        file_name = f"{len(list((self.folder / table).iterdir()))}.parquet"
        pq.write_table(
            chain.make_arrow_table(table, rows), self.folder / table / file_name
        )
        start_query().awaitTermination()

    def assert_replay_changes_nothing(
        self,
        start_query: Callable[[], StreamingQuery],
        *table_readers: Callable[[], DataFrame],
    ) -> None:
        """Delete the last batch's commit to simulate a crash, and assert that replay is idempotent."""
        snapshots = [read().toArrow() for read in table_readers]
        commits_dir = Path(self.settings.checkpoint, "commits")
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink()
        query = start_query()
        query.awaitTermination()
        assert query.recentProgress[0].batchId == last_batch_id
        for read, expected in zip(table_readers, snapshots, strict=True):
            assert_same_table(read().toArrow(), expected)
