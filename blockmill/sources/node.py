"""A live EVM node, called from many tasks at once."""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from urllib.parse import urlsplit

from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from blockmill import scratch
from blockmill.sources import rpc
from blockmill.sources.runs import run_heights
from blockmill.sources.transport import (
    ANSWER_SCHEMA,
    RpcCaller,
    Connection,
    HttpConnection,
)


@dataclass(frozen=True)
class Node:
    """Fetches from a node with at most `tasks` times `connections_per_task` calls in flight.

    Raw answers are kept under `answers_folder`, or in the scratch space without one.
    """

    connect: Callable[[], Connection]
    tasks: int = 8
    connections_per_task: int = 4
    max_tries: int = rpc.DEFAULT_MAX_TRIES
    backoff_seconds: float = 1.0
    answers_folder: str | None = None

    @classmethod
    def at(cls, url: str, timeout_seconds: float = 30.0, **options) -> Node:
        """The node behind an HTTP or HTTPS address."""
        parts = urlsplit(url)
        if parts.scheme not in ("http", "https") or not parts.hostname:
            raise ValueError(
                "The node's address must start with http:// or https:// and a host"
            )
        return cls(partial(HttpConnection, url, timeout_seconds), **options)

    def answer(self, requests: DataFrame, attempt: int) -> DataFrame:
        if attempt > 1:
            time.sleep(self.backoff_seconds * 2 ** (attempt - 2))
        schema = StructType(
            requests.schema.fields + from_arrow_schema(ANSWER_SCHEMA).fields
        )
        spread = requests.repartition(self.tasks, *rpc.REQUEST_KEY)
        return spread.mapInArrow(
            RpcCaller(self.connect, self.connections_per_task), schema
        )

    def responses(self, runs: DataFrame) -> DataFrame:
        parent = self.answers_folder or scratch.new_path(runs.sparkSession, "answers")
        requests = rpc.build_requests(run_heights(runs))
        folder = f"{parent}/fetch-{uuid.uuid4().hex}"
        calls = rpc.fetch_with_retries(
            requests, self, folder, self.max_tries
        ).withColumnsRenamed(
            {"tries": "call_id", "body": "call_body", "last_error": "call_error"}
        )
        return rpc.pair_calls(calls)
