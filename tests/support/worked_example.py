"""A minimal synthetic archive with hand-calculated expected results."""

from datetime import date, datetime

from backissue import schemas
from tests.support.odd_tables import article, make_batch, make_link, listing, response

_API_BASE_URL = "https://gate.example/proxy?query=https://api.example"
_URL = "https://news.example/a"
_TEXT = '<a href="/a#x"><a href="/b">'

TABLES = {
    "rubrics": [
        {"id": "0-up", "title": "topics"},
        {"id": "1", "parent_id": "0", "title": "Science"},
        {"id": "2", "parent_id": "1"},
    ],
    "rubrics_objects": [
        *[make_link("1", "10", "2024-03-04 10:00:00")] * 2,
        make_link("1", "9", "2024-03-11 10:00:00"),
        make_link("2", "10", "2024-03-05 08:00:00"),
        make_link("2", "7", "2024-03-06 08:00:00"),
        make_link("5", None, None, "photo"),
    ],
    "articles": [
        article(
            "10",
            title="Да",
            url=_URL,
            release_date="202403040900",
            is_active="1",
            full_text=_TEXT,
        ),
        article("9", None),
        article("8", "error"),
    ],
    "listing_responses": [
        listing(1, "1", "[]"),
        listing(1, "1", "[{}]"),
        listing(1, "2", "[]", elapsed_ms=5001),
        listing(2, "0-up", "[]"),
    ],
    "article_responses": [
        response("9", 0, "first"),
        response("9", 1, "later"),
        response("8", 60, ""),
    ],
    "batch_log": [
        make_batch(1, 1, "2024-03-04 10:00:00", 10, 200, 60, steps=(20, 150, 30)),
        make_batch(2, 1, "2024-03-04 10:05:00", 20, 300, 60),
        make_batch(3, 1, "2024-03-04 10:15:00", 30, 400, 60),
    ],
}


def _listing_url(rubric_id):
    return f"{_API_BASE_URL}/rubricator/{rubric_id}.json"


def _article_url(obj_id):
    return f"{_API_BASE_URL}/object/article-{obj_id}.json"


def _to_article_tuple(row):
    return tuple(row.get(name) for name in schemas.ARTICLES.names)


def _monday(hour, minute=0):
    return datetime(2024, 3, 4, hour, minute)


_ARTICLES = [_to_article_tuple(row) for row in TABLES["articles"]]
_SIZES = {
    "title": (2, 4),
    "url": (22, 22),
    "release_date": (12, 12),
    "is_active": (1, 1),
    "full_text": (28, 28),
}

EXPECTED_RESULTS = {
    "next_pending_batch": [("9", 1)],
    "build_request_urls": [
        *(("listing", i, _listing_url(i)) for i in ("0-up", "1", "2")),
        *(("article", i, _article_url(i)) for i in ("10", "9", "8")),
    ],
    "plan_request_batches": [
        *(("listing", i, _listing_url(i), None) for i in ("0-up", "1", "2")),
        *(("article", i, _article_url(i), 1) for i in ("7", "9")),
    ],
    "fetch_pending_articles": [("9", _article_url("9"), "first")],
    "fetch_concurrent": [("9", "first"), ("7", "")],
    "fetch_by_key": [
        (rubric_id, _listing_url(rubric_id), body)
        for rubric_id, body in [("0-up", ""), ("1", "[]"), ("1", "[{}]"), ("2", "")]
    ],
    "scan_table": [("10", "Да", _URL, "202403040900")],
    "project_rubric_ids": [("0-up", 0), ("1", 3), ("2", 2)],
    "filter_pending": [_to_article_tuple({"obj_id": "9"})],
    "count_pending": [(1,)],
    "key_violations": [
        ("rubrics_objects", ["1", "10"], 2),
        ("rubrics_objects", ["5", None], 1),
    ],
    "ensure_table": _ARTICLES,
    "insert_if_absent": [*_ARTICLES, _to_article_tuple({"obj_id": "7"})],
    "rubric_paths": [
        ("0-up", "0-up", 0, ["0-up"], "topics", 1),
        ("1", "0-up", 1, ["0-up", "1"], "topics > Science", 1),
        ("2", "0-up", 2, ["0-up", "1", "2"], "topics > Science > 2", 0),
    ],
    "subtree_article_counts": [("0-up", 3, 0, 3), ("1", 2, 2, 3), ("2", 1, 2, 2)],
    "new_article_ids": [("7",)],
    "stream_new_articles": [("7",)],
    "filter_article_links": [
        tuple(row.values()) for row in TABLES["rubrics_objects"][:5]
    ],
    "distinct_object_ids": [("10",), ("9",), ("7",)],
    "keyed_links": [
        ("1", "10", "2024-03-04 10:00:00", "article", 2),
        ("1", "9", "2024-03-11 10:00:00", "article", 1),
        ("2", "10", "2024-03-05 08:00:00", "article", 1),
        ("2", "7", "2024-03-06 08:00:00", "article", 1),
    ],
    "status_counts": [
        *(
            (n, status, None, None, 1)
            for n in range(4)
            for status in ("success", "error", None)
        ),
        *((n, None, None, None, 3) for n in (4, 5, 6, 7)),
    ],
    "orphan_audit": [
        ("link_without_rubric", "5", 1),
        ("link_without_id", "5", 1),
        ("link_without_article", "7", 1),
        ("article_without_link", "8", 1),
        ("rubric_without_link", "0-up", 1),
        ("rubric_without_parent", "1", 1),
    ],
    "rubric_load_coverage": [
        ("0-up", "topics", 0, 0, 0, 0, 0, None),
        ("1", "Science", 2, 0, 1, 1, 0, 0.5),
        ("2", None, 2, 1, 0, 1, 0, 0.5),
    ],
    "article_column_profile": [
        (
            (name, 1, 0, 0, 0, 1, *_SIZES[name])
            if name in _SIZES
            else (name, 1, 1, 0, 0, 0, None, 0)
        )
        for name in schemas.PAYLOAD_COLUMNS
    ],
    "audit_sample": [
        ("1", "10", "success", 1, 1.0),
        ("1", "9", None, 1, 1.0),
        ("2", "10", "success", 1, 1.0),
    ],
    "load_progress": [
        (1, 1, 60, 10, 200, 180_000.0, "2024-03-04 13:00:00"),
        (2, 1, 60, 30, 500, 216_000.0, "2024-03-04 13:05:00"),
        (3, 1, 60, 60, 900, 240_000.0, "2024-03-04 13:15:00"),
    ],
    "format_local_time": [
        (1, "2024-03-04 13:00:00"),
        (2, "2024-03-04 13:05:00"),
        (3, "2024-03-04 13:15:00"),
    ],
    "run_summary": [(1, 3, 60, 60, True, 300.0, 600.0, 0.75)],
    "batch_time_model": [(2024, 3, 100.0, 10.0, 0.0, 110 / 3_600_000)],
    "outage_periods": [(datetime(2024, 3, 10, 2), datetime(2024, 3, 10, 3), 1, 1, 1)],
    "stream_load_sessions": [
        (1, _monday(10), _monday(10, 5), 2, 30),
        (1, _monday(10, 15), _monday(10, 15), 1, 30),
    ],
    "article_catalog": [("10", "Да", _URL, ["1", "2"], ["Science", ""], _monday(10))],
    "latest_per_rubric": [
        ("1", 1, "10", _monday(9), "Да"),
        ("2", 1, "10", _monday(9), "Да"),
    ],
    "rubric_weekly_trends": [
        ("1", date(2024, 3, 4), 1, 0.0, None),
        ("1", date(2024, 3, 11), 1, 0.25, 4.0),
        ("2", date(2024, 3, 4), 2, 0.0, None),
    ],
    "rubric_cooccurrence": [("1", "2", 2, 2, 1, 1 / 3, 0.75)],
    "resolve_inline_links": [
        ("10", 1, _URL, "10", "resolved"),
        ("10", 2, "https://news.example/b", None, "missing"),
    ],
}
