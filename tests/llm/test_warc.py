import base64
import gzip
import hashlib
import re
from collections import Counter
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pytest

from backissue.llm.capture_index import url_key
from backissue.llm.warc import WebArchive
from tests.llm.support import EDGE_CASE_TEXTS, generate_text, table

PAGES = [
    (i, f"https://s{i % 7}.example.org/{i}", generate_text(20, i % 150))
    for i in range(200)
]
PAGES += [(i, "http://hot.example/", generate_text(5, i)) for i in range(200, 300)]
PAGES += [(300 + i, None, html) for i, html in enumerate(EDGE_CASE_TEXTS)]
# Synthetic header injection case: the URL and payload both mimic WARC record headers.
PAGES += [
    (
        -1,
        "http://é.example/a b\r\nWARC-Type: x",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n",
    )
]


def pages(spark, rows):
    ids, urls, html = zip(*rows) if rows else ([], [], [])
    string_values = {"url": urls, "html": html, "digest": urls, "payload": urls}
    columns = {
        name: pa.array(values, pa.string()) for name, values in string_values.items()
    }
    return table(spark, page_id=pa.array(ids, pa.int64()), **columns)


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    web_archive = WebArchive(
        spark.newSession(), str(tmp_path_factory.mktemp("archive"))
    )
    web_archive.spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    pages_df = pages(web_archive.spark, [*PAGES, (None, "http://no.example/id", "x")])
    web_archive.write(
        pages_df,
        datetime(2024, 5, 6, tzinfo=UTC),
        max_file_bytes=9000,
        lines_per_block=7,
    )
    return web_archive


def test_records_round_trip_through_index(archive):
    first_id_by_html = {}
    for page_id, _, html in sorted(PAGES):
        first_id_by_html.setdefault(html or "", page_id)
    expected = []
    for page_id, url, html in sorted(PAGES):
        payload = (html or "").encode()
        original_id = first_id_by_html[html or ""]
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if original_id == page_id:
            expected.append(
                (page_id, url, "response", None, digest, len(payload), payload)
            )
        else:
            expected.append(
                (page_id, url, "revisit", original_id, digest, len(payload), None)
            )
    records_df = archive.read(archive.find(pages(archive.spark, PAGES)))
    assert sorted(map(tuple, records_df.collect())) == expected


def test_revisit_records_resolve_to_original_payloads(archive):
    requested_pages = [
        page for page in PAGES if 150 <= page[0] < 200 or page[1] is None
    ]
    restored_df = archive.pages(archive.find(pages(archive.spark, requested_pages)))
    expected = [(page_id, url, html or "") for page_id, url, html in requested_pages]
    assert sorted(map(tuple, restored_df.collect())) == expected


def test_finds_captures_by_url_and_domain(archive):
    urls = [
        "HTTP://www.hot.example:80/#top",
        "http://s1.example.org/1",
        "http://a/",
        "http://zz/",
    ]
    matches = archive.find(table(archive.spark, url=urls)).collect()
    assert sorted(row.page_id for row in matches) == [1, *range(200, 300)]
    matches = archive.find_domains(
        table(archive.spark, domain=["example.org", "ot.example"])
    )
    assert sorted(row.page_id for row in matches.collect()) == list(range(200))


def test_writes_standard_warc_files_and_sorted_index_blocks(archive):
    type_counts = Counter()
    for path in Path(archive.location).glob("warc/*"):
        remaining = gzip.decompress(path.read_bytes())
        while remaining:
            header, _, remaining = remaining.partition(b"\r\n\r\n")
            length = int(re.search(rb"Content-Length: (\d+)$", header)[1])
            assert remaining[length : length + 4] == b"\r\n\r\n"
            type_counts[re.match(rb"WARC/1.1\r\nWARC-Type: (\w+)", header)[1]] += 1
            remaining = remaining[length + 4 :]
    assert (
        type_counts[b"response"] + type_counts[b"revisit"] == len(PAGES)
        and type_counts[b"warcinfo"] > 8
    )

    block_files = sorted(Path(archive.location).glob("index/blocks/*"))
    lines = b"".join(
        gzip.decompress(path.read_bytes()) for path in block_files
    ).splitlines()
    assert lines == sorted(lines) and len(lines) == len(PAGES)
    assert len(block_files) > 1 and archive.index.directory().count() <= len(
        PAGES
    ) / 7 + len(block_files)


def test_url_key_reverses_host_labels(spark):
    urls = ["https://me@WWW.Blog.example.com:8080/A?y=1&x=2#top", "example.com", None]
    keys = dict(table(spark, url=urls).select("url", url_key("url")).collect())
    assert keys == dict(
        zip(urls, ["com,example,blog:8080)/a?x=2&y=1", "com,example)/", "-"])
    )


def test_small_payloads_and_duplicate_rows_are_written_as_responses(spark, tmp_path):
    pages_df = pages(
        spark, [(1, "a", "x"), (2, "a", "x"), *[(3, "b", "xy")] * 2, (4, "c", "xy")]
    )
    web_archive = WebArchive(spark, str(tmp_path))
    web_archive.write(pages_df, min_revisit_bytes=2)
    capture_counts = Counter(
        (row.page_id, row.refers_to) for row in web_archive.find(pages_df).collect()
    )
    assert capture_counts == {(1, None): 1, (2, None): 1, (3, None): 2, (4, 3): 1}
    with pytest.raises(FileExistsError):
        web_archive.write(pages_df)


def test_empty_archive_returns_no_records(spark, tmp_path):
    web_archive = WebArchive(spark, str(tmp_path))
    web_archive.write(pages(spark, []))
    assert web_archive.read(web_archive.find(pages(spark, PAGES[:3]))).collect() == []
