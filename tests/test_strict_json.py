"""Tests comparing the JSON expressions with Python's parser on synthetic and fuzzed input."""

import json
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from backissue.functions import strict_json
from backissue.functions.strict_json import with_parsed_column
from tests.support import reading
from tests.support.tables import make_df, collect_rows

_KEYS = st.sampled_from(
    ["id", "kind", "Id", "a b", "é", "<", "", "😀", "Ａ", "\uffff", "\uffff😀"]
)
_SCALARS = (
    st.none()
    | st.booleans()
    | st.integers(-(10**14), 10**14)
    | st.integers(-(10**6), 10**6).map(lambda hundredths: hundredths / 100)
    | st.text(max_size=6)
    | st.sampled_from(
        ["1.0", "[1]", "{", "null", "-0", "1e3", "\\u001F", "<&>\u2028\x1f\x0b"]
    )
)
_VALUES = st.recursive(
    _SCALARS,
    lambda inner: st.lists(inner, max_size=3)
    | st.dictionaries(_KEYS, inner, max_size=3),
)
_ENTRIES = st.fixed_dictionaries({}, optional={"id": _VALUES, "kind": _VALUES})
_LISTINGS = st.lists(_ENTRIES, max_size=3)


def evaluate(spark, bodies, parser, value_expr="parsed"):
    parsed_df = with_parsed_column(make_df(spark, body=bodies), "parsed", parser)
    return [
        row["value"]
        for row in collect_rows(parsed_df.selectExpr(f"{value_expr} AS value"))
    ]


def expected_entries(body):
    entries = reading.objects(body)
    return entries and [
        {name: reading.text(e, name) for name in ("id", "kind")} for e in entries
    ]


def generate_corrupted_bodies(body, n_copies):
    rng = random.Random(7)
    tokens = [
        *"[]{},:\"'\\ \n\t0-.e/\x00\xa0",
        "null",
        "NaN",
        "\\u12",
        "]]}",
        ",[{}]",
        "",
    ]
    for _ in range(n_copies):
        start = rng.randrange(len(body) + 1)
        yield body[:start] + rng.choice(tokens) + body[
            start + rng.choice([0, 1, 1, 2, 1000]) :
        ]


def test_to_stored_text_and_as_text_for_each_json_type(spark):
    cases = [
        ("{}", None, None),
        ('{"v": null}', "null", None),
        ('{"v": ""}', "", ""),
        ('{"v": "<p>\\u00e9 &quot;</p>"}', "<p>é &quot;</p>", "<p>é &quot;</p>"),
        ('{"v": "[\\"<\\"]"}', '["<"]', '["<"]'),
        ('{"v": true}', "true", "true"),
        ('{"v": 100.0}', "100", "100"),
        ('{"v": 1.50}', "1.5", "1.5"),
        ('{"v": 1, "V": 2, "v": 3}', "3", "3"),
        ('{"v": [{"z": 1, "b": "é\\/"}]}', '[{"b":"é/","z":1}]', '[{"b":"é/","z":1}]'),
        ('{"v": ["<&>"]}', r'["\u003c\u0026\u003e"]', r'["\u003c\u0026\u003e"]'),
        (r'{"v": ["\u001F\\u001F"]}', r'["\u001f\\u001F"]', r'["\u001f\\u001F"]'),
    ]
    parser = strict_json.parse_object("body", ["v"])
    expr = f"array({strict_json.to_stored_text('parsed.v')}, {strict_json.as_text('parsed.v')})"

    actual = evaluate(spark, [body for body, _, _ in cases], parser, expr)

    assert actual == [[stored, text] for _, stored, text in cases]


def test_keys_are_sorted_by_code_point_at_every_depth(spark):
    keys = [
        "😀",
        "Ａ",
        "\ue000",
        "\uffff",
        "\uffff ",
        "\uffff\uffff😀",
        "a😀",
        "aＡ",
        "\U00010000",
        "z",
    ]
    body = json.dumps({key: [dict.fromkeys(keys, key), 1.5] for key in keys})

    parser = strict_json.parse("body", "variant")
    expr = strict_json.compact_json("parsed")

    assert evaluate(spark, [body], parser, expr) == [
        reading.compact(reading.strict(body))
    ]


def test_numbers_parse_identically_in_entries_and_objects(spark):
    numbers = [
        "-0",
        "-0.0",
        "1.0",
        "1e3",
        "1E-7",
        "0.00000010",
        "123456789.50",
        "9" * 25,
    ]
    bodies = [f'{{"id": {number}}}' for number in numbers]
    entry_parser = strict_json.parse_entries("concat('[', body, ']')", ["id"])
    object_parser = strict_json.parse_object("body", ["id"])

    assert evaluate(spark, bodies, entry_parser, "parsed[0].id") == evaluate(
        spark, bodies, object_parser, strict_json.as_text("parsed.id")
    )


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(listings=st.lists(_LISTINGS, min_size=25, max_size=25), ascii_only=st.booleans())
def test_parse_entries_returns_any_value_as_text(spark, listings, ascii_only):
    bodies = [json.dumps(listing, ensure_ascii=ascii_only) for listing in listings]

    actual = evaluate(spark, bodies, strict_json.parse_entries("body", ["id", "kind"]))

    assert actual == [expected_entries(body) for body in bodies]


@pytest.mark.parametrize("indent", [None, 1])
def test_corrupted_body_is_accepted_iff_still_valid_json(spark, indent):
    listing = [
        {"id": 12, "kind": "ab", "more": {"x": ["y\n", None]}},
        {},
        {"kind": "c", "id": "d"},
    ]
    bodies = list(generate_corrupted_bodies(json.dumps(listing, indent=indent), 4000))

    def get_accepted_bodies(parser):
        flags = evaluate(spark, bodies, parser, "parsed IS NOT NULL")
        return {body for body, flag in zip(bodies, flags, strict=True) if flag}

    assert get_accepted_bodies(strict_json.parse("body", "variant")) == {
        body for body in bodies if reading.strict(body) is not reading.NOT_JSON
    }
    assert get_accepted_bodies(strict_json.parse_entries("body", ["id", "kind"])) == {
        body for body in bodies if reading.objects(body) is not None
    }


def test_long_text_is_not_truncated(spark):
    text = "слово " * 500_000 + "конец"
    parser = strict_json.parse_object("body", ["full-text"])
    expr = strict_json.to_stored_text("parsed.`full-text`")

    assert evaluate(spark, [json.dumps({"full-text": text})], parser, expr) == [text]
