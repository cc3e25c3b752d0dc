"""Web archives in the WARC 1.1 format (ISO 28500), with an index for random access.

An archive is a folder: ``warc`` holds the records, one gzip member each, and ``index`` holds the
capture index. The index's directory is written last, so an incomplete archive cannot be read.
"""

import base64
import hashlib
import itertools
import string
import uuid
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from datetime import UTC, datetime
from operator import itemgetter
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from backissue.llm.capture_index import CaptureIndex, url_key
from backissue.llm.members import (
    MemberFiles,
    append_member,
    rows_to_batches,
    get_member_files,
    read_member,
    batches_to_rows,
)
from backissue.llm.scratch import materialize, stored
from backissue.operators.joins import lookup_join
from backissue.sources.files import HadoopFolder

_CAPTURE_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "refers_to": pa.int64(),
        "refers_to_url": pa.string(),
        "filename": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
    }
)
_BLANK_LINE = b"\r\n\r\n"
_URI_SAFE_CHARACTERS = string.punctuation


@dataclass(frozen=True)
class WebArchive:
    spark: SparkSession
    location: str

    @property
    def index(self) -> CaptureIndex:
        return CaptureIndex(self.spark, f"{self.location}/index")

    def write(
        self,
        pages: DataFrame,
        captured_at: datetime | None = None,
        min_revisit_bytes: int = 0,
        max_file_bytes: int = 1 << 30,
        lines_per_block: int = 1000,
    ) -> None:
        """Write one record for each row of ``page_id``, ``url`` and ``html`` into a new archive.

        Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the smallest id gets
        a response record and the others get revisit records. Null html becomes an empty payload,
        and a page without a URL uses ``urn:page:ID``. Duplicate rows are all written; rows with a
        null id are skipped. Task retries are idempotent, writing the same bytes to the same files.
        """
        folder = HadoopFolder(self.spark, self.location)
        if folder.exists("warc"):
            raise FileExistsError(folder.uri("warc"))
        folder.make("warc")
        files = self._files()
        capture_time = (captured_at or datetime.now(UTC)).astimezone(UTC)

        def write_records(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rows = map(_Page._make, batches_to_rows(batches))
            return rows_to_batches(
                _write_warc_files(rows, files, capture_time, max_file_bytes),
                _CAPTURE_SCHEMA,
            )

        payloads = pages.where("page_id IS NOT NULL").selectExpr(
            "bigint(page_id) AS page_id", "url", "binary(nvl(html, '')) AS payload"
        )
        payloads = payloads.withColumn("digest", F.unhex(F.sha2("payload", 256)))
        digests = payloads.where(F.length("payload") >= min_revisit_bytes).drop(
            "payload"
        )
        with stored(digests) as stored_digests, stored(
            _find_revisits(stored_digests.rows)
        ) as revisits:
            joined_df = payloads.join(
                revisits.for_join(), ["page_id", "digest"], "left"
            )
            sorted_df = joined_df.sortWithinPartitions(
                "page_id", "url", "digest"
            ).select(*_Page._fields)
            with stored(
                sorted_df.mapInArrow(write_records, from_arrow_schema(_CAPTURE_SCHEMA))
            ) as captures:
                timestamp = F.lit(f"{capture_time:%Y%m%d%H%M%S}")
                line = F.concat_ws(
                    " ", url_key("url"), timestamp, F.to_json(F.struct("*"))
                )
                self.index.write(
                    captures.rows.select(line.alias("line")), lines_per_block
                )

    def find(self, urls: DataFrame) -> DataFrame:
        """Return the captures of each ``url`` and its equivalent forms, with record locations."""
        return self._captures(urls, F.concat(url_key("url"), F.lit(" ")))

    def find_domains(self, domains: DataFrame) -> DataFrame:
        """Return the captures of each ``domain`` and its subdomains."""
        host = F.substring_index(url_key("domain"), ")", 1)
        prefixes = F.array(*(F.concat(host, F.lit(delimiter)) for delimiter in "),:"))
        return self._captures(domains, F.explode(prefixes))

    def read(self, captures: DataFrame) -> DataFrame:
        """Read the captures' records by byte range, and check each payload against its digest.

        A revisit has the digest and size of the full payload, and a null ``payload``.
        """
        files = self._files()

        def read_records(rows: Iterable[tuple]) -> Iterator[tuple]:
            for filename, file_rows in itertools.groupby(rows, itemgetter(0)):
                with files.open(filename) as file:
                    for _, offset, page_id, length, url in file_rows:
                        yield page_id, url, *_parse_record(
                            read_member(file, offset, length)
                        )

        sort_keys = ["filename", "offset", "page_id"]
        locations = materialize(captures.select(*sort_keys, "length", "url")).rows
        # These rows are tiny compared with the records they point to, so prevent coalescing.
        n_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        return (
            locations.repartitionByRange(n_partitions, *sort_keys)
            .sortWithinPartitions(sort_keys)
            .mapInArrow(
                lambda batches: rows_to_batches(
                    read_records(batches_to_rows(batches)), _RECORD_SCHEMA
                ),
                from_arrow_schema(_RECORD_SCHEMA),
            )
        )

    def pages(self, captures: DataFrame) -> DataFrame:
        """Return each capture's ``page_id``, ``url`` and ``html``, resolving revisit records."""
        captures = materialize(captures).rows
        revisits = captures.where("refers_to IS NOT NULL")
        key = url_key("refers_to_url")
        prefix = F.format_string('%s %s {"page_id":%d,', key, "time", "refers_to")
        originals = self._captures(revisits, prefix).dropDuplicates(["page_id"])
        locations = originals.selectExpr(
            "page_id AS refers_to", "filename", "offset", "length"
        )
        resolved_revisits = lookup_join(
            revisits.select("page_id", "url", "refers_to"),
            materialize(locations).rows,
            "refers_to",
            spread_by="page_id",
        )
        responses = captures.where("refers_to IS NULL").select(
            resolved_revisits.columns
        )
        records = self.read(responses.union(resolved_revisits))
        return records.selectExpr("page_id", "url", "string(payload) AS html")

    def _captures(self, df: DataFrame, prefix: Column) -> DataFrame:
        lines = self.index.search(df.select(prefix.alias("prefix")))
        fields = F.split("line", " ", 3)
        capture = F.from_json(fields[2], from_arrow_schema(_CAPTURE_SCHEMA)).alias(
            "capture"
        )
        return lines.select(capture, fields[1].alias("time")).select(
            "capture.*", "time"
        )

    def _files(self) -> MemberFiles:
        return get_member_files(self.spark, f"{self.location}/warc")


class _Page(NamedTuple):
    page_id: int
    url: str | None
    refers_to: int | None
    refers_to_url: str | None
    payload: bytes


def _find_revisits(digests: DataFrame) -> DataFrame:
    """Return the pages whose payload duplicates that of a page with a smaller id."""
    groups = digests.groupBy("digest").agg(
        F.min("page_id").alias("refers_to"),
        F.min_by("url", "page_id").alias("refers_to_url"),
        F.count("*").alias("n_pages"),
    )
    duplicates = lookup_join(
        digests, groups.where("n_pages > 1"), "digest", spread_by="page_id"
    )
    return duplicates.where("page_id > refers_to").drop("url", "n_pages").distinct()


def _write_warc_files(
    pages: Iterator[_Page],
    files: MemberFiles,
    capture_time: datetime,
    max_file_bytes: int,
) -> Iterator[tuple]:
    date = f"{capture_time:%Y-%m-%dT%H:%M:%SZ}"
    for file_index, first_page in enumerate(pages):
        filename = f"{capture_time:%Y%m%d%H%M%S}-{TaskContext.get().partitionId():05d}-{file_index:03d}.warc.gz"
        with files.create(filename) as stream:
            append_member(stream, _build_info_record(filename, date))
            for page in itertools.chain([first_page], pages):
                yield *page[:-1], filename, *append_member(
                    stream, _build_page_record(page, date)
                )
                if stream.tell() >= max_file_bytes:
                    break


def _build_info_record(filename: str, date: str) -> bytes:
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(date, filename),
        "WARC-Date": date,
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    return _serialize_record(
        headers, b"software: backissue\r\nformat: WARC File Format 1.1\r\n"
    )


def _build_page_record(page: _Page, date: str) -> bytes:
    digest = _payload_digest(page.payload)
    warc_headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(date, page.page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page.url, page.page_id),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page.page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(page.payload),
    }
    if page.refers_to is None:
        return _serialize_record(
            warc_headers,
            _serialize_headers("HTTP/1.1 200 OK", http_headers) + page.payload,
        )
    revisit_headers = {
        "WARC-Type": "revisit",
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "WARC-Refers-To": _record_id(date, page.refers_to, digest),
        "WARC-Refers-To-Target-URI": _target_uri(page.refers_to_url, page.refers_to),
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": page.refers_to,
    }
    return _serialize_record(
        warc_headers | revisit_headers,
        _serialize_headers("HTTP/1.1 200 OK", http_headers),
    )


def _parse_record(record: bytes) -> tuple:
    warc_headers, body = _parse_message(record)
    http_headers, payload = _parse_message(body[: int(warc_headers["Content-Length"])])
    digest = warc_headers["WARC-Payload-Digest"].removeprefix("sha1:")
    if warc_headers["WARC-Type"] == "revisit":
        refers_to = int(warc_headers["Refers-To-Page-ID"])
        return "revisit", refers_to, digest, int(http_headers["Content-Length"]), None
    if _payload_digest(payload) != digest:
        raise ValueError(
            f"The payload of {warc_headers['WARC-Record-ID']} does not match its digest."
        )
    return "response", None, digest, len(payload), payload


def _serialize_record(headers: Mapping[str, object], block: bytes) -> bytes:
    return (
        _serialize_headers("WARC/1.1", {**headers, "Content-Length": len(block)})
        + block
        + _BLANK_LINE
    )


def _serialize_headers(start_line: str, headers: Mapping[str, object]) -> bytes:
    lines = [start_line, *(f"{name}: {value}" for name, value in headers.items())]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def _parse_message(message: bytes) -> tuple[dict[str, str], bytes]:
    head, _, body = message.partition(_BLANK_LINE)
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:]), body


def _target_uri(url: str | None, page_id: int) -> str:
    return quote(url, safe=_URI_SAFE_CHARACTERS) if url else f"urn:page:{page_id}"


def _record_id(*key_parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def _payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()
