"""Test run settings, the HTTP connection, and fetching from a node."""

import base64
import http.client
import io
import json

import pytest
from blockmill.sources.chain_head import HeadReader
from blockmill.sources.node import Node
from blockmill.sources.transport import HttpConnection
from tests.support.chain import make_dataframe, make_response
from tests.support.fake_node import FakeNode


@pytest.fixture
def fake_node(tmp_path) -> FakeNode:
    return FakeNode(tmp_path / "node")


def test_head_reader_rechecks_recent_heights_and_waits_for_new_blocks(fake_node):
    reader = HeadReader(fake_node.connect, start=10, recheck=3, max_heights=20)
    offset, ranges = reader.initialOffset(), []
    assert reader.read(offset)[1] == offset
    for head in (11, 11, 50, 50):
        fake_node.serve(make_response(0, head))
        rows, offset = reader.read(offset)
        ranges.append([row[1:] for row in rows])
    assert ranges == [[(10, 2)], [], [(10, 22)], [(29, 22)]]


class ScriptedSocket:
    """Fake TCP socket that replays raw HTTP responses."""

    def __init__(self, *answers: bytes):
        self.answers = list(answers)
        self.sent = b""
        self.opened = []

    def sendall(self, data: bytes) -> None:
        self.sent += data

    def makefile(self, mode: str) -> io.BytesIO:
        return io.BytesIO(self.answers.pop(0))

    def close(self) -> None:
        pass


@pytest.fixture
def socket(monkeypatch) -> ScriptedSocket:
    fake_socket = ScriptedSocket()

    def connect(connection: http.client.HTTPConnection) -> None:
        fake_socket.opened.append(
            (connection.host, connection.port, connection.timeout)
        )
        connection.sock = fake_socket

    monkeypatch.setattr(http.client.HTTPConnection, "connect", connect)
    return fake_socket


def make_http_response(status: int, body: bytes, length: int | None = None) -> bytes:
    return b"HTTP/1.1 %d X\r\nContent-Length: %d\r\n\r\n%s" % (
        status,
        length or len(body),
        body,
    )


def test_url_credentials_are_sent_as_basic_auth(socket):
    socket.answers = [make_http_response(200, b"{}")]
    # These are dummy credentials.
    HttpConnection("http://reader:p%40ss@node.invalid", timeout_seconds=5).post("{}")
    assert b"Authorization: Basic " + base64.b64encode(b"reader:p@ss") in socket.sent


@pytest.mark.parametrize(
    "answer, seconds, error",
    [
        (make_http_response(429, b"{}"), 5, "HTTP status 429"),
        (make_http_response(502, b"<html>"), 5, "HTTP status 502"),
        (make_http_response(200, b"{", length=9), 5, "IncompleteRead"),
        (b"", 5, "RemoteDisconnected"),
        (make_http_response(200, b"{}"), 1e-9, "timed out"),
    ],
)
def test_http_errors_truncated_responses_and_timeouts_are_transport_failures(
    socket, answer, seconds, error
):
    socket.answers = [answer]
    with pytest.raises(OSError, match=error):
        HttpConnection("http://node.invalid", seconds).post("{}")


def test_node_requires_http_url():
    with pytest.raises(ValueError, match="http"):
        Node.at("node.invalid:8545")
