"""A small test archive in which nearly every row is an edge case.

All data is synthetic, and the malformed response bodies are intentional.
"""

import json
from datetime import datetime, timedelta
from itertools import count

from backissue import schemas

# DST starts on this day in the test session time zone (New York), skipping 02:00-03:00.
START = datetime(2024, 3, 10, 1, 0)
ERROR_PAGE = "<html>\r\n<body>502</body>\r\n</html>"
NULL_STEP_TIMINGS = (None, None, None)

_response_ids = count(100, 7)


def _serialize_body(value):
    return value if value is None or isinstance(value, str) else json.dumps(value)


def response(
    request_id, offset_minutes, body, elapsed_ms=100, http_status=200, **columns
):
    return {
        "response_id": next(_response_ids),
        "request_id": request_id,
        "fetched_at": START + timedelta(minutes=offset_minutes),
        "http_status": http_status,
        "elapsed_ms": elapsed_ms,
        "body": _serialize_body(body),
        **columns,
    }


def taxonomy(cycle_id, body, **columns):
    return response("", cycle_id, body, cycle_id=cycle_id, **columns)


def listing(cycle_id, rubric_id, body, **columns):
    return response(rubric_id, cycle_id * 30 + 0.01, body, cycle_id=cycle_id, **columns)


def make_listing_entries(*ids, kind="article", timestamp="2024-03-01 10:00:00"):
    return [{"id": object_id, "datetime": timestamp, "kind": kind} for object_id in ids]


def make_link(rubric_id, object_id, timestamp="2024-03-01 10:00:00", kind="article"):
    return {
        "rubric_id": rubric_id,
        "object_id": object_id,
        "datetime": timestamp,
        "kind": kind,
    }


def article(obj_id, status="success", **columns):
    serialized = {name: _serialize_body(value) for name, value in columns.items()}
    return {"obj_id": obj_id, "migration_status": status, **serialized}


def make_batch(
    batch_id,
    run_id,
    finished_at,
    n_rows=50,
    elapsed_ms=1000,
    backlog=120,
    steps=NULL_STEP_TIMINGS,
):
    values = (
        batch_id,
        run_id,
        datetime.fromisoformat(finished_at),
        backlog,
        n_rows,
        elapsed_ms,
    )
    return dict(zip(schemas.BATCH_LOG.names, (*values, *steps), strict=True))


def make_nested_taxonomy(depth):
    node = {"id": "leaf"}
    for level in range(depth):
        node = {"id": f"level {level}", "childs": [node]}
    return node


def _render_anchors(*hrefs):
    return "".join(f'<p><a href="{href}">далее</a></p>\r\n' for href in hrefs)


RUBRICS = [
    dict(zip(schemas.RUBRICS.names, row, strict=True))
    for row in [
        ("0-up", None, "topics", "/topics/"),
        ("1-up", None, "places", "/places/"),
        ("1", "0", "Has a root's number", "/one/"),
        ("10", "0", "Наука", "/science/"),
        ("11", "10", None, None),
        ("12", "11", " padded ", ""),
        ("13", "12", "Наука", "/science/"),
        ("20", "1", "North", "/north/"),
        ("30", "gone", "Dangling", None),
        ("31", "30", "Below the dangling one", None),
        ("40", "42", "Circle", None),
        ("41", "40", "Circle", None),
        ("42", "41", "Circle", None),
        ("43", "42", "Below the circle", None),
        ("44", "44", "Its own parent", None),
        ("50", None, None, None),
        ("", "50", "", None),
    ]
]

LINKS = [
    *[make_link("10", "1")] * 3,
    make_link("10", "1", "2024-02-30 10:00:00"),
    make_link("10", "1", "2024-04-31 10:00:00"),
    make_link("10", "1", "2025-01-01 00:00:00", "photo"),
    make_link("11", "1", "2024-03-10 02:30:00"),
    make_link("13", "1", "2024-02-04 23:59:59"),
    make_link("10", "2", "2024-02-05 00:00:00"),
    make_link("11", "2", None),
    make_link("10", "3", "2024-01-29 00:00:00"),
    make_link("12", "3", "2024-03-01 10:00:00\n"),
    make_link("12", "3", "01.03.2024"),
    make_link("10", "4", "2024-01-22 00:00:00"),
    make_link("10", "9", "2024-03-04 00:00:00"),
    make_link("10", "10", "0000-00-00 00:00:00"),
    make_link("10", "11", "0001-01-01 00:00:00"),
    *(
        make_link("20", object_id, "")
        for object_id in ("5", "6", "7", "07", "7 ", "", "8", "é", "😀")
    ),
    make_link("20", "\uffff", "2024-03-01 24:00:00"),
    make_link("20", None),
    make_link("20", None, kind=None),
    make_link("20", "90", kind="Article"),
    make_link("20", "90", kind="article "),
    make_link("20", "90", kind=None),
    make_link("20", "91", None, None),
    make_link("41", "1"),
    make_link("43", "2"),
    make_link("unknown", "2"),
    make_link("unknown", "60"),
]

ARTICLES = [
    article(
        "1",
        title='"Quoted" \\ заголовок\u2028',
        url="https://news.example/a.html",
        full_text=_render_anchors(
            "/b.html?x=1#y", "/a.html", "/b.html#top?", "/gone.html", "//x.test/"
        ),
        release_date="202403100230",
        date_modified="2024-03-10 02:30:00",
        index_priority="007",
        is_active="1",
        is_paid="true",
        spiegel="null",
        authors=[
            {"id": 7, "name": None},
            {"id": "7", "name": "Renamed"},
            {"id": 8},
            {"name": "?"},
        ],
        images=[
            {
                "height": 2**31,
                "width": "0640",
                "paid": True,
                "source": "A&B",
                "src": "a.jpg",
            }
        ],
        links=[
            *[{"id": 10, "type": "category"}, {"id": 500, "type": "story"}] * 2,
            {"id": "99", "type": "category", "title": ["<b>", 1.50]},
            {"type": "story"},
        ],
        projects=[{"id": 301}, {"id": "301"}, {"id": 302, "title": "Second"}],
        process_status="done",
        entities_text="kept",
    ),
    article(
        "2",
        title="",
        url="https://news.example/b.html",
        full_text=_render_anchors(
            "https://news.example/a.html", "", "https://news.example"
        )
        + 'HREF="/c"',
        release_date="202403100130",
        date_modified="2024-03-10T02:30:00",
        index_priority="1234567890",
        is_active="true",
        is_announce="TRUE",
        is_paid="0",
        authors=[{"id": 7, "name": "Old name"}, {"id": 2**63, "name": 5}],
        images="false",
        links=[{"id": "500", "type": "story"}, {"id": -1, "type": "Story"}],
        projects=[],
        elastic_status="indexed",
    ),
    article(
        "10",
        title="null",
        url="https://news.example/b.html",
        full_text=_render_anchors("/c.html") + '<a href="/unclosed',
        release_date="202403100230",
        is_active="1",
        authors={"id": 7},
        links=[{"id": 500, "type": "story"}],
        projects=[{"title": "No id"}, {"id": 301}],
    ),
    article(
        "9",
        url="https://news.example/c.html",
        release_date="202402301200",
        date_modified="0000-01-01 00:00:00",
        index_priority="١",
        is_active="1",
        authors=[{"id": 8, "name": "Undated"}, {"id": 9.0, "name": "Fraction"}],
        links="[]",
        projects='[{"id":301}] x',
    ),
    article(
        "11", release_date="000101010000", is_active="1", authors=[{"id": 7}, None]
    ),
    article(
        "12",
        release_date="202403100230\n",
        is_active=" 1",
        full_text="long " * 40,
        links=[{"id": 20, "type": "category"}] * 2,
    ),
    article(
        "3",
        None,
        title="Requeued",
        url="https://news.example/gone.html",
        entities_text="e",
    ),
    article("4", None, process_status="failed"),
    article("5", None),
    article("15", None),
    article("16", None, title="Only bad answers"),
    article("6", "error", title="Left over", process_status="failed"),
    article("7", "error"),
    article("17", "error", title="Never answered"),
    article("8", "", title="Odd status"),
]

_LEAF = {"id": "11", "childs": None}
_SCIENCE = {"id": 10, "title": "Наука", "uri": "/science/", "childs": [_LEAF]}
_BROKEN_KEYS = [{"id": "10"}, {"id": None}, {}, {"id": "1-up"}]
_NORTH = {
    "id": 20,
    "title": "North",
    "uri": "/north/",
    "extra": {"childs": [1], "id": 10},
}

TAXONOMY_RESPONSES = [
    taxonomy(1, {"topics": [_SCIENCE], "places": [_NORTH]}),
    taxonomy(2, {"topics": [_SCIENCE, *_BROKEN_KEYS], "places": []}),
    taxonomy(3, {"topics": [_SCIENCE | {"title": 1.50, "uri": {"b": "<", "a": None}}]}),
    taxonomy(
        5,
        {"topics": [_SCIENCE], "places": [_NORTH], "a.b": [make_nested_taxonomy(40)]},
        http_status=500,
    ),
    taxonomy(
        7,
        ' {"topics": 1,\r\n"places": [{"id": 12}, {"id": 20}],\n"topics": [{"id": 10}]}\n',
    ),
    *(
        taxonomy(cycle_id, body, elapsed_ms=None if cycle_id % 2 else cycle_id)
        for cycle_id, body in enumerate(
            [
                None,
                "",
                "{}",
                "[]",
                "null",
                ERROR_PAGE,
                '{"topics": null}',
                '{"topics": {"id": 1}}',
                '{"topics": [{"id": 1, "childs": [null]}]}',
                '{"topics": [{"id": 1, "childs": "[]"}]}',
                '{"topics": [{"id": 1, "childs": {}}]}',
                '{"topics": [{"id": 1}]} <!-- cached -->',
                '{"topics": [{"id": 1}',
                '\ufeff{"topics": []}',
            ],
            start=10,
        )
    ),
]

LISTING_RESPONSES = [
    *[listing(1, "10", make_listing_entries(1, "1", 2, 70))] * 2,
    listing(1, "20", make_listing_entries(5, 71), elapsed_ms=None),
    listing(1, "unknown", make_listing_entries(72), elapsed_ms=0),
    listing(2, "10", make_listing_entries(2, 70)),
    listing(3, "10", make_listing_entries(1, kind="photo")),
    listing(4, "10", make_listing_entries(1)),
    listing(5, "10", "[]"),
    listing(5, "20", ERROR_PAGE, http_status=502),
    listing(
        7, "10", make_listing_entries(1, 1, 2, 70, "", "7 ", None), http_status=500
    ),
    listing(7, "10", '[{}, {"kind": "photo", "id": 73, "kind": "article", "ID": 1}]'),
    listing(7, "10", '[{"id": 1.0, "datetime": false, "kind": {"b": 1, "a": "&"}}]'),
    listing(7, "11", " [ ] "),
    listing(7, "0-up", make_listing_entries(74)),
    listing(7, "unknown", make_listing_entries(72)),
    listing(7, "20", make_listing_entries(5)),
    listing(7, "20", None, elapsed_ms=6000, http_status=None),
    *(
        listing(8, "12", body, elapsed_ms=5001)
        for body in [
            "",
            " ",
            "null",
            "{}",
            '{"id": 1, "kind": "article"}',
            '[{"id": 1, "kind": "article"}, 1]',
            '[{"id": 1, "kind": "article"}, null]',
            '[[{"id": 1}]]',
            '[{"id": 1, "kind": "article"},]',
            '[{"id": 1, "kind": "article"}]]',
            '[{"id": 1, "kind": "article"}], []',
            "[{'id': 1, 'kind': 'article'}]",
            '[{"id": NaN}]',
        ]
    ),
]

ARTICLE_RESPONSES = [
    response(
        "1",
        0,
        {"obj_id": "1", "title": "First", "date_modified": "2024-03-10 02:30:00"},
    ),
    response(
        "1",
        20,
        '{"date_modified":"2024-03-10 02:30:00","title":"\\u0046irst", "obj_id": 1}',
    ),
    response(
        "1",
        20,
        {"obj_id": "1", "title": None, "spiegel": 1.0, "full-text": "<p>&amp;</p>"},
    ),
    response(
        "1",
        10,
        {"obj_id": "1", "title": "Late", "date_modified": "2024-03-09 00:00:00"},
    ),
    response("1", 30, ERROR_PAGE),
    response(
        "2",
        1,
        {"obj_id": "2", "date_modified": "2020-01-01 00:00:00", "is_active": True},
    ),
    response(
        "9", 1, {"obj_id": "9", "date_modified": "yesterday", "full_text": "Misspelled"}
    ),
    *[
        response(
            "3", 2, {"obj_id": "3", "links": [{"z": "<&>\u2028\x1f\\u001F", "a": 2.50}]}
        )
    ]
    * 2,
    response(
        "3",
        2,
        {"obj_id": "3", "title": "Tied", "geo.point": {"obj_id": "4"}, "Title": ""},
    ),
    response("4", 3, {"obj_id": "2", "title": "Another article"}, elapsed_ms=30000),
    response("4", 4, {"obj_id": "4", "migration_status": "x", "process_status": "x"}),
    response(
        "5",
        5,
        '{"obj_id":"0", "title":"a", "title": "[<]", "obj_id": 5}',
        elapsed_ms=30001,
    ),
    response("6", 6, "[]"),
    *[response("6", 7, '{"obj_id": "6"} <!-- cached -->')] * 2,
    response(
        "6", 8, {"obj_id": "6", "title": "Repaired"}, elapsed_ms=None, http_status=500
    ),
    response("6", 9, {"obj_id": "6", "title": "Repaired again"}),
    *(
        response("7", 1440 + minute, body)
        for minute, body in enumerate(
            [
                "null",
                '"7"',
                "{}",
                '{"obj_id": null}',
                "{'obj_id': '7'}",
                '{"obj_id":"7",}',
                " \r\n",
            ]
        )
    ),
    response("7", 1500, ERROR_PAGE, http_status=None),
    response("07", 14.99, {"obj_id": 7}),
    response("70", 15, {"obj_id": "70", "title": "Loaded before it was listed"}),
    response(
        "73", 3000, {"obj_id": "73", "release_date": 202403100230}, elapsed_ms=None
    ),
    response("", 16, {"obj_id": "", "title": "The empty id"}),
    # A two-hour outage, an hour with exactly 50% failures, then a gap and a one-hour outage.
    *(
        response(request_id, minute, body, elapsed_ms=None, http_status=None)
        for request_id, minute, body in [
            ("16", 60, ""),
            ("16", 119.99, None),
            ("16", 120, ""),
            ("80", 130, ""),
            ("80", 140, ERROR_PAGE),
            ("80", 180, ""),
            ("81", 190, ERROR_PAGE),
            ("81", 300, None),
        ]
    ),
]

BATCH_LOG = [
    # Moscow put its clocks back by an hour at 22:00 UTC on this day.
    *[make_batch(1, 1, "2014-10-25 21:59:59.999", steps=(10, 800, 190))] * 2,
    make_batch(3, 1, "2014-10-25 22:04:59.999", 20, 700, steps=(10, None, 190)),
    make_batch(2, 1, "2014-10-25 22:10:00", 50, None, None),
    make_batch(4, 1, "2014-10-25 22:10:00", 50, 30000),
    make_batch(5, 2, "2024-03-09 23:30:00", 0, 0, None, steps=(0, 0, 0)),
    make_batch(6, 3, "2024-03-10 01:59:00", 10, 300),
    make_batch(7, 3, "2024-03-10 02:03:00", 20, 500),
    make_batch(8, 3, "2024-03-10 03:01:00", 30, 700),
    make_batch(9, 3, "2024-03-10 03:02:00.5", 40, 900),
    *(make_batch(i, 4, "1969-12-31 23:59:59.5", elapsed_ms=i) for i in (10, 11, 12)),
    make_batch(13, 5, "2020-06-01 12:00:00", elapsed_ms=None),
    make_batch(14, 6, "2021-06-01 12:00:00", 10, 400, steps=(None, 300, 90)),
    make_batch(15, 6, "2021-06-01 12:00:01", 20, 500, steps=(10, 400, 90)),
]

ALL_TABLES = {
    "rubrics": RUBRICS,
    "rubrics_objects": LINKS,
    "articles": ARTICLES,
    "taxonomy_responses": TAXONOMY_RESPONSES,
    "listing_responses": LISTING_RESPONSES,
    "article_responses": ARTICLE_RESPONSES,
    "batch_log": BATCH_LOG,
}

# Simulate an API outage: the same stored tables, but no usable responses.
OUTAGE_TABLES = ALL_TABLES | {
    "taxonomy_responses": [row for row in TAXONOMY_RESPONSES if row["cycle_id"] >= 10],
    "listing_responses": [
        listing(cycle_id, "10", ERROR_PAGE) for cycle_id in range(10, 14)
    ],
    "article_responses": [row for row in ARTICLE_RESPONSES if not row["body"]],
}
