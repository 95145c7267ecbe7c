"""HTTP transport for making RPC calls to a node from Spark tasks."""

import base64
import http.client
import sys
import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import UTC, datetime
from queue import SimpleQueue
from typing import Protocol
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ANSWER_SCHEMA = pa.schema(
    {
        "sent_at": pa.timestamp("us", "UTC"),
        "elapsed_ms": pa.int64(),
        "call_body": pa.string(),
        "call_error": pa.string(),
    }
)

# Responses can be megabytes each, so tasks yield them in small batches.
_ANSWERS_PER_BATCH = 64


class Connection(Protocol):
    """Sends one request at a time. `post` returns the response body or raises OSError."""

    def post(self, request_body: str) -> str: ...

    def close(self) -> None: ...


class HttpConnection:
    """A keep-alive HTTP or HTTPS connection with a per-request timeout."""

    def __init__(self, url: str, timeout_seconds: float):
        parts = urlsplit(url)
        is_https = parts.scheme == "https"
        connection_cls = (
            http.client.HTTPSConnection if is_https else http.client.HTTPConnection
        )
        self._connection = connection_cls(
            parts.hostname, parts.port, timeout=timeout_seconds
        )
        self._target = (parts.path or "/") + (f"?{parts.query}" if parts.query else "")
        self._timeout_seconds = timeout_seconds
        self._headers = {"Content-Type": "application/json"}
        if parts.username is not None:
            creds = unquote(f"{parts.username}:{parts.password or ''}")
            self._headers["Authorization"] = (
                f"Basic {base64.b64encode(creds.encode()).decode()}"
            )

    def post(self, request_body: str) -> str:
        try:
            status, body = self._exchange(request_body)
        except (OSError, http.client.HTTPException) as error:
            self.close()
            raise OSError(f"{type(error).__name__}: {error}") from error
        if (
            status == http.client.TOO_MANY_REQUESTS
            or status >= http.client.INTERNAL_SERVER_ERROR
        ):
            raise OSError(f"HTTP status {status}")
        return body.decode(errors="replace")

    def _exchange(self, request_body: str) -> tuple[int, bytes]:
        deadline = time.monotonic() + self._timeout_seconds
        self._connection.request(
            "POST", self._target, request_body.encode(), self._headers
        )
        with self._connection.getresponse() as response:
            chunks = []
            # The socket timeout only catches inactivity; the deadline also catches slow responses.
            while chunk := response.read1(2**16):
                if time.monotonic() > deadline:
                    raise TimeoutError("timed out")
                chunks.append(chunk)
            if response.length:
                raise http.client.IncompleteRead(b"".join(chunks), response.length)
            return response.status, b"".join(chunks)

    def close(self) -> None:
        self._connection.close()


@dataclass(frozen=True)
class RpcCaller:
    """A `mapInArrow` function that posts each `request_body` and appends the response columns."""

    connect: Callable[[], Connection]
    connections: int

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pool: SimpleQueue[Connection] = SimpleQueue()
        for _ in range(self.connections):
            pool.put(self.connect())
        try:
            with ThreadPoolExecutor(self.connections) as executor:
                for batch in batches:
                    for offset in range(0, batch.num_rows, _ANSWERS_PER_BATCH):
                        requests = batch.slice(offset, _ANSWERS_PER_BATCH)
                        bodies = requests["request_body"].to_pylist()
                        responses = list(
                            executor.map(lambda body: _send_request(pool, body), bodies)
                        )
                        yield _append_answer_columns(requests, responses)
        finally:
            while not pool.empty():
                pool.get().close()


def _send_request(pool: SimpleQueue, request_body: str) -> dict:
    connection = pool.get()
    response = {"sent_at": datetime.now(UTC)}
    start_time = time.monotonic()
    try:
        response["call_body"] = connection.post(request_body)
    except OSError as error:
        response["call_error"] = str(error) or type(error).__name__
    finally:
        pool.put(connection)
    return {**response, "elapsed_ms": int((time.monotonic() - start_time) * 1000)}


def _append_answer_columns(
    requests: pa.RecordBatch, responses: list[dict]
) -> pa.RecordBatch:
    columns = (
        requests.columns + pa.RecordBatch.from_pylist(responses, ANSWER_SCHEMA).columns
    )
    return pa.RecordBatch.from_arrays(
        columns, requests.schema.names + ANSWER_SCHEMA.names
    )
