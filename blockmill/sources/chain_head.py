"""A streaming source that polls a node for its latest block height."""

import json
import logging
import sys
import time
from collections.abc import Callable, Iterator
from contextlib import closing
from dataclasses import dataclass

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, SimpleDataSourceStreamReader
from pyspark.sql.types import StructType

from blockmill.sources import rpc
from blockmill.sources.transport import Connection

# Spark runs the reader in a separate process, so serialise this module along with it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

logger = logging.getLogger(__name__)

_HEAD_REQUEST = rpc.request_text(rpc.HEAD_METHOD)


@dataclass(frozen=True)
class HeadReader(SimpleDataSourceStreamReader):
    """Emits one ingestion run per micro-batch as the chain head advances.

    Each run covers at most `max_heights` new heights and refetches the preceding `recheck` heights,
    so a typical shallow reorganisation needs no second fetch. The offset stores the next height, so
    a restarted stream resumes from there. If set, `last` overrides the chain head.
    """

    connect: Callable[[], Connection]
    start: int
    recheck: int = 12
    max_heights: int = 10_000
    last: int | None = None

    def initialOffset(self) -> dict:
        return {"next_height": self.start, "run_id": 0}

    def read(self, start: dict) -> tuple[Iterator[tuple], dict]:
        next_height = min(self._head() + 1, start["next_height"] + self.max_heights)
        if next_height <= start["next_height"]:
            return iter([]), start
        run_id = max(time.time_ns() // 1_000, start["run_id"] + 1)
        end = {"next_height": next_height, "run_id": run_id}
        return self.readBetweenOffsets(start, end), end

    def readBetweenOffsets(self, start: dict, end: dict) -> Iterator[tuple]:
        first_height = max(start["next_height"] - self.recheck, self.start)
        return iter([(end["run_id"], first_height, end["next_height"] - first_height)])

    def poll(self) -> int:
        """Fetch the latest block height from the node."""
        with closing(self.connect()) as connection:
            return int(json.loads(connection.post(_HEAD_REQUEST))["result"], 16)

    def _head(self) -> int:
        """Return the target height, or -1 if polling fails. The next trigger retries."""
        try:
            return self.poll() if self.last is None else self.last
        except (OSError, ValueError, KeyError, TypeError) as error:
            logger.warning("The node didn't give its newest height: %r", error)
            return -1


def stream_head_runs(spark: SparkSession, reader: HeadReader) -> DataFrame:
    """Return a stream of `run_id`, `start_number` and `height_count` that tracks the chain head."""

    class ChainHead(DataSource):
        def schema(self) -> str:
            return "run_id bigint, start_number bigint, height_count bigint"

        def simpleStreamReader(self, schema: StructType) -> HeadReader:
            return reader

    spark.dataSource.register(ChainHead)
    return spark.readStream.format(ChainHead.name()).load()
