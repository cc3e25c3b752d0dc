"""Executor-side downloads: send each batch's requests concurrently, then save and log the batch."""

import http.client
import threading
import time
import urllib.error
import urllib.request
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import groupby
from operator import itemgetter
from urllib.parse import SplitResult, quote, urlsplit

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem

# Takes a URL, a timeout in seconds and per-request options; returns the HTTP status and body.
Getter = Callable[..., tuple[int | None, str]]

_READ_BYTES = 64 * 1024
_URL_CHARACTERS = "!#$%&'()*+,/:;=?@[]"
_REDIRECTS = {301, 302, 303, 307, 308}
_RESPONSE_IDS_PER_BATCH = 1 << 24

# Keep-alive connections, keyed by thread, scheme and host.
_connections: dict[tuple[int, str, str], http.client.HTTPConnection] = {}


def http_get(url: str, timeout: float) -> tuple[int | None, str]:
    """Send a GET request. Error statuses do not raise, since only the body matters downstream."""
    deadline = time.monotonic() + timeout
    parsed_url = urlsplit(quote(url, safe=_URL_CHARACTERS))
    try:
        with _open_url(parsed_url, timeout) as response:
            body = bytearray()
            # The socket timeout resets on every read, so a slow response needs an overall deadline.
            while chunk := response.read1(_READ_BYTES):
                if time.monotonic() > deadline:
                    raise TimeoutError(url)
                body += chunk
            return response.status, body.decode("utf-8", "replace")
    except Exception:
        _close_connection(parsed_url)
        raise


def replay(
    url: str,
    timeout: float,
    http_status: int | None,
    elapsed_ms: int | None,
    body: str | None,
) -> tuple[int | None, str]:
    """Return a recorded response, or raise ``TimeoutError`` if its latency exceeds the timeout."""
    if (elapsed_ms or 0) / 1000 > timeout:
        raise TimeoutError(url)
    return http_status, body or ""


@dataclass(frozen=True)
class BatchFileStore:
    """A shared directory with one atomically written Parquet file per batch."""

    address: str
    schema: pa.Schema

    def has(self, batch_id: int) -> bool:
        file_system, root = FileSystem.from_uri(self.address)
        return file_system.get_file_info(f"{root}/{batch_id}.parquet").is_file

    def save(self, batch_id: int, rows: list[dict]) -> None:
        file_system, root = FileSystem.from_uri(self.address)
        temp_path = f"{root}/.{uuid.uuid4().hex}.draft"
        pq.write_table(
            pa.Table.from_pylist(rows, self.schema), temp_path, filesystem=file_system
        )
        file_system.move(temp_path, f"{root}/{batch_id}.parquet")


@dataclass(frozen=True)
class Downloader:
    """Batch downloader. Durations are in seconds; ``labels`` are added to saved and logged rows."""

    get: Getter
    n_threads: int
    timeout: float
    pause: float
    labels: dict
    answers: BatchFileStore
    log: BatchFileStore | None = None

    def land(self, requests: Iterable[dict]) -> int:
        """Download requests, which must be sorted by ``batch_id``, and return the number processed.

        Failures and timeouts are recorded with an empty body. Batches saved by an earlier task
        attempt are not fetched again.
        """
        n_processed, start_time = 0, time.monotonic()
        with ThreadPoolExecutor(self.n_threads) as pool:
            for batch_id, batch in groupby(requests, itemgetter("batch_id")):
                if n_processed:
                    time.sleep(self.pause)
                    start_time = time.monotonic()
                n_processed += self._land_batch(batch_id, list(batch), pool, start_time)
        return n_processed

    def _land_batch(
        self,
        batch_id: int,
        batch: list[dict],
        pool: ThreadPoolExecutor,
        start_time: float,
    ) -> int:
        select_end = fetch_end = time.monotonic()
        if not self.answers.has(batch_id):
            first_id = batch_id * _RESPONSE_IDS_PER_BATCH
            responses = list(
                pool.map(self._answer, batch, range(first_id, first_id + len(batch)))
            )
            fetch_end = time.monotonic()
            self.answers.save(batch_id, responses)
        save_end = time.monotonic()
        if self.log and not self.log.has(batch_id):
            log_entry = {
                "batch_id": batch_id,
                "finished_at": _utc_now(),
                "n_rows": len(batch),
                "elapsed_ms": _to_milliseconds(save_end - start_time),
                "select_ms": _to_milliseconds(select_end - start_time),
                "fetch_ms": _to_milliseconds(fetch_end - select_end),
                "save_ms": _to_milliseconds(save_end - fetch_end),
            }
            self.log.save(batch_id, [self.labels | log_entry])
        return len(batch)

    def _answer(self, request: dict, response_id: int) -> dict:
        start_time = time.monotonic()
        try:
            status, body = self.get(
                request["url"], self.timeout, **request.get("options", {})
            )
        except (OSError, http.client.HTTPException, ValueError):
            status, body = None, ""
        return {
            **self.labels,
            **request,
            "response_id": response_id,
            "fetched_at": _utc_now(),
            "http_status": status,
            "elapsed_ms": _to_milliseconds(time.monotonic() - start_time),
            "body": body,
        }


def _open_url(parsed_url: SplitResult, timeout: float):
    """Open a URL on this thread's connection, falling back to urllib for proxies and redirects."""
    if parsed_url.scheme in {"http", "https"} - urllib.request.getproxies().keys():
        response = _send_request(parsed_url, timeout)
        if response.status not in _REDIRECTS:
            return response
        _close_connection(parsed_url)
    try:
        return urllib.request.urlopen(parsed_url.geturl(), timeout=timeout)
    except urllib.error.HTTPError as error_response:
        return error_response


def _send_request(parsed_url: SplitResult, timeout: float) -> http.client.HTTPResponse:
    key = _connection_key(parsed_url)
    is_reused = key in _connections
    if not is_reused:
        is_https = parsed_url.scheme == "https"
        connection_cls = (
            http.client.HTTPSConnection if is_https else http.client.HTTPConnection
        )
        _connections[key] = connection_cls(parsed_url.netloc, timeout=timeout)
    try:
        _connections[key].request(
            "GET", SplitResult("", "", *parsed_url[2:4], "").geturl()
        )
        return _connections[key].getresponse()
    except ConnectionError:
        if not is_reused:
            raise
    # The server closed the idle connection, so the request never arrived. Reconnect and retry.
    _close_connection(parsed_url)
    return _send_request(parsed_url, timeout)


def _close_connection(parsed_url: SplitResult) -> None:
    if connection := _connections.pop(_connection_key(parsed_url), None):
        connection.close()


def _connection_key(parsed_url: SplitResult) -> tuple[int, str, str]:
    return threading.get_ident(), parsed_url.scheme, parsed_url.netloc


def _utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


def _to_milliseconds(seconds: float) -> int:
    return round(seconds * 1000)
