"""Pure-Python reference parsers for response bodies and stored values."""

import json
import re
from collections import defaultdict
from datetime import datetime
from decimal import Decimal
from functools import cache

from backissue.schemas import PAYLOAD_COLUMNS

NOT_JSON = object()


def _reject_json_constant(constant):
    raise ValueError(constant)


@cache
def strict(body):
    try:
        return json.loads(
            body or "", parse_constant=_reject_json_constant, parse_float=Decimal
        )
    except ValueError:
        return NOT_JSON


def compact(value):
    if isinstance(value, dict):
        members = (f"{compact(key)}:{compact(value[key])}" for key in sorted(value))
        return "{" + ",".join(members) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(compact, value)) + "]"
    if isinstance(value, Decimal):
        return format(value.normalize(), "f")
    encoded = json.dumps(value, ensure_ascii=False)
    return re.sub("[<>&\u2028\u2029]", lambda match: f"\\u{ord(match[0]):04x}", encoded)


def stored_value(record, field):
    if field not in record:
        return None
    return record[field] if isinstance(record[field], str) else compact(record[field])


def text(record, field):
    return None if record.get(field) is None else stored_value(record, field)


def is_objects(value):
    return isinstance(value, list) and all(
        isinstance(element, dict) for element in value
    )


def objects(body):
    return strict(body) if is_objects(strict(body)) else None


def document(body):
    return strict(body) if isinstance(strict(body), dict) else None


def is_good(response):
    return text(document(response["body"]) or {}, "obj_id") == response["request_id"]


def payload(response):
    """Extract the payload columns from a response; all are null if the response is None."""
    record = (response and document(response["body"])) or {}
    field_by_column = {name: name for name in PAYLOAD_COLUMNS} | {
        "full_text": "full-text"
    }
    return {
        name: stored_value(record, field) for name, field in field_by_column.items()
    }


def _parse_timestamp(pattern, value):
    match = re.fullmatch(pattern, value or "", re.ASCII)
    try:
        return datetime(*map(int, match.groups())) if match else None
    except ValueError:
        return None


def parse_datetime(value):
    return _parse_timestamp(r"(\d{4})-(\d\d)-(\d\d) (\d\d):(\d\d):(\d\d)", value)


def parse_release_date(value):
    return _parse_timestamp(r"(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)", value)


def tree(body):
    """Flatten a taxonomy into nodes in document order; return an empty list if malformed."""
    roots = document(body) or {}
    if not all(map(is_objects, roots.values())):
        return []
    stack = [
        (
            {"id": f"{i}-up", "title": name, "uri": f"/{name}/", "childs": children},
            None,
            0,
        )
        for i, (name, children) in enumerate(roots.items())
    ]
    nodes = []
    while stack:
        node, parent_id, depth = stack.pop(0)
        children = [] if node.get("childs") is None else node["childs"]
        if not is_objects(children):
            return []
        fields = {
            "title": text(node, "title"),
            "uri": text(node, "uri"),
            "depth": depth,
        }
        nodes.append({"id": text(node, "id"), "parent_id": parent_id, **fields})
        stack[:0] = [(child, text(node, "id"), depth + 1) for child in children]
    return nodes


def parse_rubrics(body):
    """Parse a taxonomy document into rubric rows; return an empty list if invalid."""
    nodes = tree(body)
    if len({node["id"] for node in nodes} - {None}) < len(nodes):
        return []
    for node in nodes:
        if node.pop("depth") == 1:
            node["parent_id"] = node["parent_id"].removesuffix("-up")
    return nodes


def parse_links(response):
    return [
        {
            "rubric_id": response["request_id"],
            "object_id": text(element, "id"),
            "datetime": text(element, "datetime"),
            "kind": text(element, "kind"),
        }
        for element in objects(response["body"]) or []
    ]


def extract_article_pairs(links):
    """Return the distinct (rubric_id, object_id) pairs of article links with a non-null ID."""
    return {
        (link["rubric_id"], link["object_id"])
        for link in links
        if link["kind"] == "article" and link["object_id"] is not None
    }


def rubrics_by_article(links):
    rubric_ids_by_article = defaultdict(set)
    for rubric_id, obj_id in extract_article_pairs(links):
        rubric_ids_by_article[obj_id].add(rubric_id)
    return rubric_ids_by_article


def once(responses):
    return list({response["response_id"]: response for response in responses}.values())


def group_by(rows, *columns):
    groups = defaultdict(list)
    for row in rows:
        key = tuple(row[column] for column in columns)
        groups[key if len(key) > 1 else key[0]].append(row)
    return groups


def answers(responses):
    """Deduplicate responses and group them by request ID, oldest first."""
    sorted_responses = sorted(
        once(responses), key=lambda row: (row["fetched_at"], row["response_id"])
    )
    return group_by(sorted_responses, "request_id")


def filter_loaded(articles):
    return [article for article in articles if article["migration_status"] == "success"]


def select_columns(row, column_names):
    return {name: row.get(name) for name in column_names.split()}
