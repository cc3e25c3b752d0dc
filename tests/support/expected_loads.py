"""Brute-force reference implementations of the queries that parse responses and update tables."""

import hashlib
from collections import Counter
from itertools import batched, groupby, pairwise
from types import SimpleNamespace

from backissue.schemas import ARTICLES, PAYLOAD_COLUMNS
from tests.support import reading as read
from tests.support.reading import (
    answers,
    group_by,
    is_good,
    once,
    payload,
    select_columns,
)

_BASE_URL = "https://gate.example/proxy?query=https://api.example"


def _latest_rubrics(tables):
    responses = sorted(tables.taxonomy_responses, key=lambda row: -row["cycle_id"])
    return next(
        filter(None, (read.parse_rubrics(row["body"]) for row in responses)), []
    )


def _links_by_cycle(tables, rubrics=None):
    """Group links by cycle, oldest first, optionally filtering to the given rubrics."""
    rubric_ids = None if rubrics is None else {rubric["id"] for rubric in rubrics}
    return {
        cycle_id: [
            link
            for response in responses
            for link in read.parse_links(response)
            if rubric_ids is None or link["rubric_id"] in rubric_ids
        ]
        for cycle_id, responses in sorted(
            group_by(once(tables.listing_responses), "cycle_id").items()
        )
    }


def _latest_links(tables, rubrics=None):
    return next(filter(None, reversed(_links_by_cycle(tables, rubrics).values())), [])


def _index_by_obj_id(articles):
    return {article["obj_id"]: dict(article) for article in articles}


def _empty_article(obj_id):
    return dict.fromkeys(ARTICLES.names) | {"obj_id": obj_id}


def _article_update(response):
    if response is not None and is_good(response):
        return payload(response) | {"migration_status": "success"}
    return payload(None) | {"migration_status": "error"}


def _load(tables, articles, links):
    target = {
        obj_id: _empty_article(obj_id)
        for _, obj_id in read.extract_article_pairs(links)
    } | _index_by_obj_id(articles)
    responses_by_id = answers(tables.article_responses)
    for obj_id, row in target.items():
        if row["migration_status"] is None:
            row |= _article_update(next(iter(responses_by_id[obj_id]), None))
    return list(target.values())


def _parse_record(response):
    record = read.document(response["body"])
    return {
        **select_columns(response, "response_id request_id"),
        "obj_id": (
            response["request_id"]
            if record is None
            else read.stored_value(record, "obj_id")
        ),
        **payload(response),
        "migration_status": "error" if record is None else "success",
    }


def _validity_periods(snapshots):
    """Yield ``(key, cycle_ids, next_cycle_id)`` for each run of consecutive cycles with a key."""
    cycles = sorted(snapshots)
    next_cycle = dict(pairwise([*cycles, None]))
    for key in set().union(*snapshots.values()):
        presence = [(key in snapshots[cycle_id], cycle_id) for cycle_id in cycles]
        for is_present, run in groupby(presence, key=lambda entry: entry[0]):
            cycle_ids = [cycle_id for _, cycle_id in run]
            if is_present:
                yield key, cycle_ids, next_cycle[cycle_ids[-1]]


def refresh_rubrics(tables):
    return _latest_rubrics(tables) or tables.rubrics


def refresh_links(tables):
    return _latest_links(tables, tables.rubrics) or tables.rubrics_objects


def reset_staging(tables):
    return _latest_links(tables, tables.rubrics)


def publish_snapshot(tables):
    return _latest_links(tables) or tables.rubrics_objects


def guard_non_empty(tables):
    return (
        next(reversed(_links_by_cycle(tables, tables.rubrics).values()), [])
        or tables.rubrics_objects
    )


def bulk_append(tables):
    return tables.rubrics_objects + [
        link for links in _links_by_cycle(tables).values() for link in links
    ]


def load_articles(tables):
    return _load(tables, tables.articles, tables.rubrics_objects)


def drain_pending(tables):
    return _load(tables, tables.articles, [])


def refresh_cycle(tables):
    live_tables = {
        "rubrics": tables.rubrics,
        "links": tables.rubrics_objects,
        "articles": tables.articles,
    }
    bodies_by_cycle = {
        row["cycle_id"]: row["body"] for row in tables.taxonomy_responses
    }
    for cycle_id in _links_by_cycle(tables):
        outcome = "published"
        for stage in live_tables:
            if outcome != "published":
                outcome = "skipped"
            elif stage == "articles":
                live_tables[stage] = _load(
                    tables, live_tables["articles"], live_tables["links"]
                )
            else:
                rubrics = read.parse_rubrics(bodies_by_cycle.get(cycle_id))
                staged_rows = (
                    rubrics
                    if stage == "rubrics"
                    else _links_by_cycle(tables, rubrics)[cycle_id]
                )
                outcome = "published" if staged_rows else "failed"
                live_tables[stage] = staged_rows or live_tables[stage]
            status_counts = Counter(
                row.get("migration_status") for row in live_tables[stage]
            )
            yield {
                "cycle_id": cycle_id,
                "stage": stage,
                "outcome": outcome,
                "n_rows": len(live_tables[stage]),
                "n_success": status_counts["success"] if stage == "articles" else None,
                "n_error": status_counts["error"] if stage == "articles" else None,
            }


def initial_load(tables):
    links = _latest_links(tables, _latest_rubrics(tables))
    rubrics = read.rubrics_by_article(links)
    for row in _load(tables, [], links):
        n_rubrics = len(rubrics[row["obj_id"]])
        yield select_columns(row, "obj_id migration_status title url release_date") | {
            "n_rubrics": n_rubrics
        }


def _apply_timeout(response, timeout):
    timed_out = (response.get("elapsed_ms") or 0) > timeout
    return response | {"http_status": None, "body": ""} if timed_out else response


def _fetched_backlog(tables):
    """Return the backlog rows after loading them from the API, ordered by ``obj_id``."""
    api = SimpleNamespace(
        article_responses=[
            _apply_timeout(row, 30000) for row in tables.article_responses
        ]
    )
    processed_ids = {
        row["obj_id"] for row in tables.articles if row["migration_status"] is not None
    }
    articles_by_id = _index_by_obj_id(
        _load(api, tables.articles, tables.rubrics_objects)
    )
    return [
        articles_by_id[obj_id]
        for obj_id in sorted(articles_by_id.keys() - processed_ids)
    ]


def batched_article_load(tables):
    backlog = _fetched_backlog(tables)
    for i, rows in enumerate(batched(backlog, 50)):
        status_counts = Counter(row["migration_status"] for row in rows)
        yield {
            "batch_no": i + 1,
            "first_id": rows[0]["obj_id"],
            "last_id": rows[-1]["obj_id"],
            "n_rows": len(rows),
            "n_success": status_counts["success"],
            "n_error": status_counts["error"],
            "n_done": 50 * i + len(rows),
            "backlog": len(backlog),
        }


def refetch_candidates(tables):
    links = group_by(
        (link for link in bulk_append(tables) if link["kind"] == "article"), "object_id"
    )
    stored_rubrics = read.rubrics_by_article(tables.rubrics_objects)
    rows = []
    for obj_id, article in sorted(
        _index_by_obj_id(read.filter_loaded(tables.articles)).items()
    ):
        known_at = read.parse_datetime(
            article["date_modified"]
        ) or read.parse_release_date(article["release_date"])
        timestamps = filter(
            None, (read.parse_datetime(link["datetime"]) for link in links[obj_id])
        )
        listed_at = max(timestamps, default=None)
        n_new_rubrics = len(
            {link["rubric_id"] for link in links[obj_id]} - stored_rubrics[obj_id]
        )
        if (
            is_relisted := known_at and listed_at and listed_at > known_at
        ) or n_new_rubrics:
            reason = "relisted" if is_relisted else "refiled"
            row = {"obj_id": obj_id, "seq_no": 0, "reason": reason}
            rows.append(
                row
                | {
                    "known_at": known_at,
                    "listed_at": listed_at,
                    "n_new_rubrics": n_new_rubrics,
                }
            )
    rows.sort(
        key=lambda row: (row["reason"], str(row["listed_at"] or "")), reverse=True
    )
    return [row | {"seq_no": seq_no} for seq_no, row in enumerate(rows, start=1)]


def resume_article_load(tables):
    backlog = _fetched_backlog(tables)
    for i, row in enumerate(backlog):
        yield {
            "obj_id": row["obj_id"],
            "fetched_in_run": 1 if i < len(backlog) // 2 else 2,
            "n_requests": 1,
            **select_columns(row, "migration_status title"),
        }


def restart_link_refresh(tables):
    n_live = len(tables.rubrics_objects)
    live_cycle_id = None
    for cycle_id, links in _links_by_cycle(tables, tables.rubrics).items():
        state_at_stop = {
            "cycle_id": cycle_id,
            "n_live_at_stop": n_live,
            "n_staged": len(links),
        }
        if links:
            n_live, live_cycle_id = len(links), cycle_id
        yield state_at_stop | {
            "published": bool(links),
            "n_live": n_live,
            "live_cycle_id": live_cycle_id,
        }


def land_live_responses(tables):
    cycle_id = min((row["cycle_id"] for row in tables.listing_responses), default=1)
    taxonomy_responses = {
        str(row["cycle_id"]): [row] for row in tables.taxonomy_responses
    }
    listing_responses = answers(
        row for row in tables.listing_responses if row["cycle_id"] == cycle_id
    )
    first_responses = {
        obj_id: responses[:1]
        for obj_id, responses in answers(tables.article_responses).items()
    }
    pending_ids = [
        row["obj_id"] for row in tables.articles if row["migration_status"] is None
    ]
    for endpoint, path, timeout, responses_by_id, request_ids in (
        ("taxonomy", "/rubricator.json", 5000, taxonomy_responses, [str(cycle_id)]),
        (
            "listing",
            "/rubricator/{}.json",
            5000,
            listing_responses,
            [row["id"] for row in tables.rubrics],
        ),
        ("article", "/object/article-{}.json", 30000, first_responses, pending_ids),
    ):
        for request_id in request_ids:
            for response in responses_by_id.get(request_id, [{}]):
                yield {
                    "endpoint": endpoint,
                    "request_id": request_id,
                    "url": _BASE_URL + path.format(request_id),
                    "http_status": _apply_timeout(response, timeout).get("http_status"),
                    "body": _apply_timeout(response, timeout).get("body") or "",
                }


def read_json_documents(tables):
    for row in tables.taxonomy_responses:
        if row["body"]:
            content = row["body"].encode()
            document = read.document(row["body"])
            yield {
                "cycle_id": row["cycle_id"],
                "n_bytes": len(content),
                "sha256": hashlib.sha256(content).hexdigest(),
                "n_names": None if document is None else len(document),
            }


def synthetic_roots(tables):
    for row in tables.taxonomy_responses:
        for i, name in enumerate(
            read.document(row["body"]) if read.tree(row["body"]) else {}
        ):
            root = {
                "id": f"{i}-up",
                "parent_id": None,
                "title": name,
                "uri": f"/{name}/",
            }
            yield select_columns(row, "cycle_id") | root


def flatten_taxonomy(tables):
    for row in tables.taxonomy_responses:
        for node_no, node in enumerate(read.tree(row["body"])):
            yield {"cycle_id": row["cycle_id"], "node_no": node_no, **node}


def taxonomy_key_violations(tables):
    for (cycle_id, node_id), nodes in group_by(
        flatten_taxonomy(tables), "cycle_id", "id"
    ).items():
        if node_id is None or len(nodes) > 1:
            violation = "null" if node_id is None else "repeated"
            yield {
                "cycle_id": cycle_id,
                "problem": violation,
                "id": node_id,
                "n_rows": len(nodes),
            }


def taxonomy_diff(tables):
    old_rubrics = {row["id"]: row for row in tables.rubrics}
    new_rubrics = {row["id"]: row for row in refresh_rubrics(tables)}
    link_counts = Counter(link["rubric_id"] for link in tables.rubrics_objects)
    for rubric_id in old_rubrics.keys() | new_rubrics.keys():
        old = old_rubrics.get(rubric_id, {})
        new = new_rubrics.get(rubric_id, {})
        if old == new:
            continue
        if old and new:
            change_type = "edited" if old["parent_id"] == new["parent_id"] else "moved"
        else:
            change_type = "added" if new else "removed"
        row = {"id": rubric_id, "change_type": change_type}
        for column in ("parent_id", "title", "uri"):
            row |= {f"old_{column}": old.get(column), f"new_{column}": new.get(column)}
        yield row | {"n_links": link_counts[rubric_id]}


def rubric_history(tables):
    snapshots = {
        row["cycle_id"]: {tuple(rubric.values()) for rubric in rubrics}
        for row in tables.taxonomy_responses
        if (rubrics := read.parse_rubrics(row["body"]))
    }
    version_counts = Counter()
    for (rubric_id, *values), cycle_ids, to_cycle_id in sorted(
        _validity_periods(snapshots), key=lambda period: period[1]
    ):
        version_counts[rubric_id] += 1
        yield {
            "id": rubric_id,
            "version_no": version_counts[rubric_id],
            **dict(zip(("parent_id", "title", "uri"), values, strict=True)),
            "from_cycle_id": cycle_ids[0],
            "to_cycle_id": to_cycle_id,
        }


def parse_array_or_empty(tables):
    for response in once(tables.listing_responses):
        links = read.parse_links(response)
        elements = [
            {"id": link["object_id"], **select_columns(link, "datetime kind")}
            for link in links
        ]
        yield {
            **select_columns(response, "response_id request_id"),
            "is_well_formed": read.objects(response["body"]) is not None,
            "elements": elements,
        }


def explode_links(tables):
    for response in once(tables.listing_responses):
        for element_no, link in enumerate(read.parse_links(response)):
            source_row = response | {"element_no": element_no}
            yield select_columns(source_row, "response_id element_no cycle_id") | link


def merge_links_keep_failed(tables):
    links_by_cycle = _links_by_cycle(tables)
    latest_cycle_id = max(
        (cycle_id for cycle_id, links in links_by_cycle.items() if links), default=None
    )
    listings = group_by(
        group_by(tables.listing_responses, "cycle_id")[latest_cycle_id], "request_id"
    )
    refreshed_ids = {
        rubric_id
        for rubric_id, responses in listings.items()
        if all(read.objects(response["body"]) is not None for response in responses)
    }
    for origin, links in (
        ("fresh", links_by_cycle.get(latest_cycle_id, [])),
        ("kept", tables.rubrics_objects),
    ):
        for link in links:
            if (link["rubric_id"] in refreshed_ids) == (origin == "fresh"):
                yield link | {"origin": origin}


def link_snapshot_diff(tables):
    old_counts = Counter(tuple(link.items()) for link in tables.rubrics_objects)
    new_counts = Counter(tuple(link.items()) for link in publish_snapshot(tables))
    for link in old_counts.keys() | new_counts.keys():
        if old_counts[link] != new_counts[link]:
            change_type = (
                "added"
                if not old_counts[link]
                else "removed" if not new_counts[link] else "recounted"
            )
            yield dict(
                link,
                n_old=old_counts[link],
                n_new=new_counts[link],
                change_type=change_type,
            )


def delisted_articles(tables):
    old_rubrics = read.rubrics_by_article(tables.rubrics_objects)
    new_rubrics = read.rubrics_by_article(
        [*merge_links_keep_failed(tables), *_latest_links(tables)]
    )
    for article in tables.articles:
        if article["obj_id"] in old_rubrics and article["obj_id"] not in new_rubrics:
            n_rubrics = len(old_rubrics[article["obj_id"]])
            yield select_columns(article, "obj_id migration_status title url") | {
                "n_rubrics": n_rubrics
            }


def link_history(tables):
    snapshots = {
        cycle_id: read.extract_article_pairs(links)
        for cycle_id, links in _links_by_cycle(tables).items()
        if links
    }
    for (rubric_id, object_id), cycle_ids, to_cycle_id in _validity_periods(snapshots):
        yield {
            "rubric_id": rubric_id,
            "object_id": object_id,
            "from_cycle_id": cycle_ids[0],
            "to_cycle_id": to_cycle_id,
            "n_cycles": len(cycle_ids),
        }


def parse_article_responses(tables):
    columns = " ".join(["response_id", "obj_id", *PAYLOAD_COLUMNS, "migration_status"])
    return [
        select_columns(_parse_record(response), columns)
        for response in once(tables.article_responses)
    ]


def parse_with_status(tables):
    columns = "response_id request_id obj_id migration_status"
    return [
        select_columns(_parse_record(response), columns)
        for response in once(tables.article_responses)
    ]


def project_article_columns(tables):
    for obj_id, responses in answers(tables.article_responses).items():
        yield {"obj_id": obj_id} | _article_update(responses[-1])


def json_field_as_text(tables):
    for response in once(tables.article_responses):
        record = read.document(response["body"]) or {}
        for name in record:
            value = read.stored_value(record, name)
            yield {
                "response_id": response["response_id"],
                "field_name": name,
                "value": value,
            }


def canonical_json(tables):
    for response in once(tables.article_responses):
        value = read.strict(response["body"])
        body = None if value is read.NOT_JSON else read.compact(value)
        yield {"response_id": response["response_id"], "body": body}


def update_by_key(tables):
    target = _index_by_obj_id(tables.articles)
    for response in sorted(
        tables.article_responses, key=lambda r: (r["fetched_at"], r["response_id"])
    ):
        record = _parse_record(response)
        if record["obj_id"] in target:
            target[record["obj_id"]] |= payload(response) | select_columns(
                record, "migration_status"
            )
    return list(target.values())


def unmatched_updates(tables):
    known_ids = (
        _index_by_obj_id(tables.articles).keys()
        | read.rubrics_by_article(tables.rubrics_objects).keys()
    )
    return [row for row in parse_with_status(tables) if row["obj_id"] not in known_ids]


def retry_failed_articles(tables):
    responses_by_id = answers(tables.article_responses)
    for article in tables.articles:
        if article["migration_status"] == "error":
            responses = responses_by_id[article["obj_id"]]
            first_valid = next(filter(is_good, responses), None)
            retry_metadata = {
                "n_attempts": (
                    responses.index(first_valid) + 1 if first_valid else len(responses)
                ),
                "response_id": first_valid["response_id"] if first_valid else None,
            }
            yield select_columns(
                article | _article_update(first_valid) | retry_metadata,
                "obj_id migration_status n_attempts response_id"
                " title url date_modified process_status",
            )


def upsert_modified_articles(tables):
    def modified_sort_key(row):
        return str(read.parse_datetime(row["date_modified"]) or "")

    target = {row["obj_id"]: row | {"outcome": "kept"} for row in tables.articles}
    for obj_id, responses in answers(filter(is_good, tables.article_responses)).items():
        candidate = sorted(map(_article_update, responses), key=modified_sort_key)[-1]
        if obj_id not in target:
            target[obj_id] = (
                _empty_article(obj_id) | candidate | {"outcome": "inserted"}
            )
        elif target[obj_id]["migration_status"] != "success" or modified_sort_key(
            candidate
        ) > modified_sort_key(target[obj_id]):
            target[obj_id] |= candidate | {"outcome": "updated"}
    columns = "obj_id outcome migration_status title date_modified is_active uannounce"
    return [select_columns(row, f"{columns} process_status") for row in target.values()]


def article_revisions(tables):
    for obj_id, responses in answers(filter(is_good, tables.article_responses)).items():
        revisions = [
            (old, new)
            for old, new in pairwise(responses)
            if payload(old) != payload(new)
        ]
        for revision_no, (old, new) in enumerate(revisions, start=1):
            yield {
                "response_id": new["response_id"],
                "obj_id": obj_id,
                "revision_no": revision_no,
                "previous_response_id": old["response_id"],
                "fetched_at": new["fetched_at"],
                "changed_columns": sorted(
                    dict(payload(new).items() - payload(old).items())
                ),
            }


def stream_article_merge(tables):
    target = _index_by_obj_id(tables.articles)
    for obj_id, responses in answers(tables.article_responses).items():
        row = target.setdefault(obj_id, _empty_article(obj_id))
        if valid_responses := list(filter(is_good, responses)):
            row |= _article_update(valid_responses[-1]) | select_columns(
                valid_responses[-1], "response_id"
            )
        elif row["migration_status"] is None:
            row |= _article_update(None)
    columns = (
        "obj_id migration_status response_id title date_modified authors process_status"
    )
    return [select_columns(row, columns) for row in target.values()]
