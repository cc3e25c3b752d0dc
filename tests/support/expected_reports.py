"""Brute-force reference implementations of the reporting queries."""

import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import pairwise
from statistics import fmean

from backissue.schemas import ENTRY_FIELDS, PAYLOAD_COLUMNS
from tests.support import graphs
from tests.support import reading as read
from tests.support.reading import (
    answers,
    group_by,
    is_good,
    filter_loaded,
    objects,
    once,
    select_columns,
    text,
)

_FLAGS = {"1": True, "true": True, "0": False, "false": False}
_JSON_TYPES = {
    str: "string",
    bool: "boolean",
    type(None): "null",
    list: "array",
    dict: "object",
}


def _entry_ids(article, column, kind=None):
    entries = [
        e for e in objects(article[column]) or [] if kind in (None, text(e, "type"))
    ]
    return {text(entry, "id") for entry in entries} - {None}


def _known(rows, column):
    return [row[column] for row in rows if row[column] is not None]


def _sightings(tables):
    return [
        response | {"rubric_id": rubric_id, "object_id": object_id}
        for response in tables.listing_responses
        for rubric_id, object_id in read.extract_article_pairs(
            read.parse_links(response)
        )
    ]


def _build_hyperlink_graph(tables):
    articles = filter_loaded(tables.articles)
    id_by_url = {
        url: min(_known(rows, "obj_id"))
        for url, rows in group_by(articles, "url").items()
    }
    edges = set()
    for article in articles:
        for href in re.findall('href="([^"]*)"', article["full_text"] or ""):
            target_url = re.sub(
                "^/", "https://news.example/", re.split("[?#]", href)[0]
            )
            if target_url in id_by_url and id_by_url[target_url] != article["obj_id"]:
                edges.add((article["obj_id"], id_by_url[target_url]))
    return _known(articles, "obj_id"), edges


def _parse_bounded_int(digits, limit):
    return (
        int(digits)
        if re.fullmatch("[0-9]+", digits or "") and int(digits) < limit
        else None
    )


def _cast_entry(entry, field_types):
    limits = {"int": 2**31, "bigint": 2**63}
    return {
        name: (
            _parse_bounded_int(text(entry, name), limits[dtype])
            if dtype in limits
            else text(entry, name)
        )
        for name, dtype in field_types.items()
    }


def _classify_response(endpoint, response):
    if not response["body"]:
        return "empty"
    if read.strict(response["body"]) is read.NOT_JSON:
        return "not_json"
    if (objects if endpoint == "listing" else read.document)(response["body"]) is None:
        return "wrong_shape"
    return "ok" if endpoint == "listing" or is_good(response) else "wrong_id"


def link_load_stats(tables):
    responses = once(tables.listing_responses)
    totals = {
        (cycle_id, None): rows
        for cycle_id, rows in group_by(responses, "cycle_id").items()
    }
    by_rubric = group_by(responses, "cycle_id", "request_id")
    for (cycle_id, rubric_id), rows in (by_rubric | totals).items():
        n_objects = sum(len(read.parse_links(row)) for row in rows)
        latencies = _known(rows, "elapsed_ms")
        yield {
            "cycle_id": cycle_id,
            "is_total": rubric_id is None,
            "rubric_id": rubric_id,
            "n_rubrics": len(group_by(rows, "request_id")),
            "n_responses": len(rows),
            "n_failed": sum(objects(row["body"]) is None for row in rows),
            "n_objects": n_objects,
            "elapsed_ms": sum(latencies) if latencies else None,
            "objects_per_second": (
                n_objects * 1000 / sum(latencies) if sum(latencies) > 0 else None
            ),
        }


def response_outcomes_daily(tables):
    rows = [
        dict(
            row,
            endpoint=endpoint,
            fetch_date=row["fetched_at"].date(),
            outcome=_classify_response(endpoint, row),
        )
        for endpoint, responses in (
            ("listing", tables.listing_responses),
            ("article", tables.article_responses),
        )
        for row in once(responses)
    ]
    group_columns = "endpoint fetch_date http_status outcome"
    for group in group_by(rows, *group_columns.split()).values():
        n_ids = len(group_by(group, "request_id"))
        yield select_columns(group[0], group_columns) | {
            "n_responses": len(group),
            "n_ids": n_ids,
        }


def stuck_requests(tables):
    pending_ids = {
        row["obj_id"] for row in tables.articles if row["migration_status"] is None
    }
    for request_id, rows in answers(tables.article_responses).items():
        if len(rows) > 1 and not any(map(is_good, rows)):
            yield {
                "request_id": request_id,
                "n_responses": len(rows),
                "n_wrong_id": sum(
                    read.document(row["body"]) is not None for row in rows
                ),
                "first_fetched_at": rows[0]["fetched_at"],
                "last_fetched_at": rows[-1]["fetched_at"],
                "wasted_ms": sum(_known(rows, "elapsed_ms")),
                "last_http_status": rows[-1]["http_status"],
                "is_pending": request_id in pending_ids,
            }


def payload_field_profile(tables):
    timestamps_by_field = defaultdict(list)
    for response in once(tables.article_responses):
        for name, value in (read.document(response["body"]) or {}).items():
            timestamps_by_field[name, _JSON_TYPES.get(type(value), "number")].append(
                response["fetched_at"]
            )
    for (name, json_type), timestamps in timestamps_by_field.items():
        yield {
            "field_name": name,
            "json_type": json_type,
            "n_responses": len(timestamps),
            "first_seen_at": min(timestamps),
            "last_seen_at": max(timestamps),
            "is_stored": name
            in {"obj_id", "full-text", *PAYLOAD_COLUMNS} - {"full_text"},
        }


def reconcile_articles(tables):
    valid_responses = answers(filter(is_good, tables.article_responses))
    for article in filter_loaded(tables.articles):
        for latest in valid_responses[article["obj_id"]][-1:]:
            for column, value in read.payload(latest).items() - article.items():
                yield {
                    "obj_id": article["obj_id"],
                    "column_name": column,
                    "stored_value": article[column],
                    "source_value": value,
                    "response_id": latest["response_id"],
                }


def embedded_link_mismatches(tables):
    listed_rubrics = read.rubrics_by_article(tables.rubrics_objects)
    for article in filter_loaded(tables.articles):
        if objects(article["links"]) is not None:
            payload_rubrics = _entry_ids(article, "links", "category")
            for rubric_id in payload_rubrics ^ listed_rubrics[article["obj_id"]]:
                found_in = "payload" if rubric_id in payload_rubrics else "listing"
                yield {
                    "obj_id": article["obj_id"],
                    "rubric_id": rubric_id,
                    "found_in": found_in,
                }


def export_article_documents(tables):
    listed_rubrics = read.rubrics_by_article(tables.rubrics_objects)
    for article in filter_loaded(tables.articles):
        if article["elastic_status"] is None:
            names = [text(entry, "name") for entry in objects(article["authors"]) or []]
            yield {
                **select_columns(article, "obj_id title url release_date full_text"),
                "author_names": [name for name in names if name is not None],
                "rubric_ids": sorted(listed_rubrics[article["obj_id"]]),
            }


def typed_articles(tables):
    for article in filter_loaded(tables.articles):
        priority = article["index_priority"] or ""
        values = {
            "release_date": read.parse_release_date(article["release_date"]),
            "date_modified": read.parse_datetime(article["date_modified"]),
            "index_priority": (
                _parse_bounded_int(priority, 2**31) if len(priority) <= 9 else None
            ),
        }
        for column in ("is_active", "is_announce", "is_paid", "spiegel"):
            values[column] = _FLAGS.get(article[column])
        for column, field_types in ENTRY_FIELDS.items():
            entries = objects(article[column])
            values[column] = entries and [
                _cast_entry(entry, field_types) for entry in entries
            ]
        invalid_columns = [
            c for c in values if values[c] is None and article[c] not in (None, "null")
        ]
        yield select_columns(article, "obj_id title") | values | {
            "bad_columns": sorted(invalid_columns)
        }


def normalize_article_entries(tables):
    label_fields = {"authors": "name", "images": "source"}
    type_fields = {"authors": "link_kind_name", "images": "type", "links": "type"}
    for article in filter_loaded(tables.articles):
        for column in ENTRY_FIELDS:
            for entry_no, entry in enumerate(objects(article[column]) or []):
                yield {
                    "obj_id": article["obj_id"],
                    "column_name": column,
                    "entry_no": entry_no,
                    "entry_key": text(entry, "src" if column == "images" else "id"),
                    "entry_label": text(entry, label_fields.get(column, "title")),
                    "entry_type": text(entry, type_fields.get(column)),
                }


def author_directory(tables):
    def release_sort_key(article):
        return (
            str(read.parse_release_date(article["release_date"]) or ""),
            article["obj_id"],
        )

    articles_by_author = defaultdict(list)
    for article in sorted(
        filter_loaded(tables.articles), key=release_sort_key, reverse=True
    ):
        for author_id in _entry_ids(article, "authors"):
            articles_by_author[author_id].append(article)
    for author_id, articles in articles_by_author.items():
        entries = [
            entry for article in articles for entry in objects(article["authors"])
        ]
        names = [
            text(entry, "name") for entry in entries if text(entry, "id") == author_id
        ]
        dates = list(
            filter(None, (read.parse_release_date(a["release_date"]) for a in articles))
        )
        yield {
            "author_id": author_id,
            "author_name": next((name for name in names if name is not None), None),
            "n_articles": len(articles),
            "n_coauthors": len(
                {text(entry, "id") for entry in entries} - {None, author_id}
            ),
            "first_released_at": min(dates, default=None),
            "last_released_at": max(dates, default=None),
        }


def story_timelines(tables):
    releases_by_story = defaultdict(list)
    for article in filter_loaded(tables.articles):
        if released_at := read.parse_release_date(article["release_date"]):
            for story_id in _entry_ids(article, "links", "story"):
                releases_by_story[story_id].append((released_at, article["obj_id"]))
    for story_id, releases in releases_by_story.items():
        release_pairs = pairwise([(None, None), *sorted(releases)])
        for seq_no, (
            (previous_released_at, previous_id),
            (released_at, obj_id),
        ) in enumerate(release_pairs, start=1):
            yield {
                "story_id": story_id,
                "obj_id": obj_id,
                "released_at": released_at,
                "seq_no": seq_no,
                "n_articles": len(releases),
                "previous_id": previous_id,
                "gap_minutes": previous_released_at
                and (released_at - previous_released_at) // timedelta(minutes=1),
            }


def project_output_rollup(tables):
    groups = defaultdict(dict)
    for article in filter_loaded(tables.articles):
        if released_at := read.parse_release_date(article["release_date"]):
            month = released_at.isoformat()[:7]
            for project in _entry_ids(article, "projects") or [None]:
                for key in (
                    ("project_month", project, month),
                    ("project", project, None),
                    ("month", None, month),
                    ("total", None, None),
                ):
                    groups[key][article["obj_id"]] = _FLAGS.get(
                        article["is_paid"], False
                    )
    for (grain, project_id, month), is_paid in groups.items():
        counts = {"n_articles": len(is_paid), "n_paid": sum(is_paid.values())}
        yield {
            "grain": grain,
            "project_id": project_id,
            "release_month": month,
            **counts,
        }


def article_link_rank(tables):
    for row in graphs.page_rank(*_build_hyperlink_graph(tables)):
        yield {"obj_id": row.pop("node"), **row}


def article_link_groups(tables):
    for row in graphs.components(*_build_hyperlink_graph(tables)):
        yield {"obj_id": row.pop("node"), **row}


def stream_link_sightings(tables):
    for rows in group_by(_sightings(tables), "rubric_id", "object_id").values():
        yield {
            **select_columns(rows[0], "rubric_id object_id"),
            "first_seen_at": min(_known(rows, "fetched_at")),
            "last_seen_at": max(_known(rows, "fetched_at")),
            "n_cycles": len(Counter(_known(rows, "cycle_id"))),
        }


def stream_fetch_health(tables):
    slide_duration = timedelta(minutes=15)
    windows = defaultdict(list)
    for response in once(tables.article_responses):
        latest_start = (
            response["fetched_at"]
            - (response["fetched_at"] - datetime.min) % slide_duration
        )
        for i in range(4):
            windows[latest_start - i * slide_duration].append(response)
    for start, rows in windows.items():
        n_valid = sum(map(is_good, rows))
        latencies = _known(rows, "elapsed_ms")
        yield {
            "window_start": start,
            "window_end": start + 4 * slide_duration,
            "n_responses": len(rows),
            "n_empty": sum(not row["body"] for row in rows),
            "n_good": n_valid,
            "error_share": 1 - n_valid / len(rows),
            "mean_elapsed_ms": fmean(latencies) if latencies else None,
        }


def stream_fetch_lag(tables):
    valid_responses = answers(filter(is_good, tables.article_responses))
    stored_ids = set(_known(tables.articles, "obj_id"))
    for object_id, rows in group_by(_sightings(tables), "object_id").items():
        if object_id not in stored_ids:
            listed_at = min(_known(rows, "fetched_at"))
            loaded_at = min(
                _known(valid_responses[object_id], "fetched_at"), default=None
            )
            yield {
                "object_id": object_id,
                "first_listed_at": listed_at,
                "first_loaded_at": loaded_at,
                "lag_seconds": loaded_at and (loaded_at - listed_at).total_seconds(),
            }
