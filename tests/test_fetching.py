"""Tests for fetching and landing responses, using file: URLs or stubs instead of a real server."""

import http.client
import io
import json
import threading
import time
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from backissue import schemas
from backissue.plans import quality
from backissue.sources import download
from backissue.sources.api import ContentApi
from backissue.sources.download import BatchFileStore, Downloader, http_get


@pytest.fixture
def wire(monkeypatch):
    """Mock sockets to replay ``answers`` and record each connection's requests in ``sent``."""
    transport = SimpleNamespace(answers=[], sent=[])

    def fake_connect(connection):
        transport.sent.append([])
        connection.sock = SimpleNamespace(
            sendall=transport.sent[-1].append,
            makefile=lambda mode: transport.answers.pop(0),
            close=list,
        )

    monkeypatch.setattr(http.client.HTTPSConnection, "connect", fake_connect)
    monkeypatch.setattr(download.urllib.request, "getproxies", dict)
    monkeypatch.setattr(download, "_connections", {})
    return transport


def make_http_response(status, body, stream_cls=io.BytesIO):
    return stream_cls(
        f"HTTP/1.1 {status} -\r\nContent-Length: {len(body)}\r\n\r\n".encode() + body
    )


def publish(api_dir, path, value):
    (api_dir / path).parent.mkdir(parents=True, exist_ok=True)
    (api_dir / path).write_text(json.dumps(value))


def read_article_statuses(archive):
    rows = archive.articles.read().collect()
    return {row.obj_id: (row.migration_status, row.title) for row in rows}


def test_batch_is_fetched_concurrently_and_saved_before_next_batch(tmp_path):
    barrier = threading.Barrier(4, timeout=10)
    start_times = []
    saved_file_counts = []

    def fake_get(url, timeout):
        start_times.append(time.monotonic())
        saved_file_counts.append(len(list(tmp_path.iterdir())))
        barrier.wait()
        return 200, url.upper()

    store = BatchFileStore(str(tmp_path), to_arrow_schema(schemas.LANDED_RESPONSES))
    requests = [
        {"url": letter, "batch_id": i // 4} for i, letter in enumerate("abcdefgh")
    ]

    Downloader(fake_get, 4, timeout=1, pause=0.1, labels={}, answers=store).land(
        requests
    )

    batches = [
        pq.read_table(path)["body"].to_pylist() for path in sorted(tmp_path.iterdir())
    ]
    assert batches == [list("ABCD"), list("EFGH")]
    assert (
        start_times[4] - start_times[3] >= 0.1
        and saved_file_counts == [0] * 4 + [1] * 4
    )


def test_error_response_body_is_preserved(wire):
    wire.answers.append(make_http_response(500, "тело".encode() + b"\xff"))

    assert http_get("https://api.example/", 1) == (500, "тело\ufffd")


def test_slow_response_body_times_out(wire):
    class SlowStream(io.BytesIO):
        def read1(self, size):
            time.sleep(0.02)
            return b"x"

    wire.answers.append(make_http_response(200, b"x" * 100, SlowStream))

    with pytest.raises(TimeoutError):
        http_get("https://api.example/", 0.1)


def test_ids_are_url_encoded_and_connections_are_reused_until_closed(wire):
    wire.answers += [
        make_http_response(200, b"1"),
        make_http_response(200, b"2"),
        io.BytesIO(),
    ]
    wire.answers.append(make_http_response(200, b"3"))

    bodies = [
        http_get(f"https://api.example/?to=/{name}", 1)[1] for name in ("7 é", "b", "c")
    ]

    assert bodies == ["1", "2", "3"]
    assert [len(requests) for requests in wire.sent] == [3, 1]
    assert wire.sent[0][0].startswith(b"GET /?to=/7%20%C3%A9 HTTP/1.1")


@pytest.mark.parametrize("base_url", ["hdfs://cluster/api", "api.example", "https://"])
def test_invalid_base_url_is_rejected(base_url):
    with pytest.raises(ValueError, match="address"):
        ContentApi(base_url)
