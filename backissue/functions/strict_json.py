"""Strict JSON parsing with Spark's built-in functions.

The API can return error pages, truncated documents and trailing comments, all of which must be
rejected. Spark's parsers stop after the first value and ignore trailing content, so the input is
always wrapped in an array and followed by its own hash as a sentinel. The hash is parsed as the
second element only if the input was exactly one JSON value.

The builders take and return SQL expression strings so that they can be nested in lambda functions.
Use :func:`with_parsed_column` to add a parsed document to a DataFrame. The session must have been
set up with :func:`backissue.session.configure_session`.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

# Characters escaped as \uXXXX in stored JSON, so that it is safe to embed in a web page.
_ESCAPED_CHARACTERS = "<>&\u2028\u2029"

# Control characters whose escape has a hex letter: upper case in Spark, lower case in stored JSON.
_HEX_LETTER_CONTROL_CHARS = "\x0b\x0e\x0f\x1a\x1b\x1c\x1d\x1e\x1f"

# Matches a NUL-delimited value that may be an array, an object or a fractional number.
_NEEDS_VARIANT_PATTERN = r"\x00(?:[\[{]|-?\d++\.\d++(?:E-?\d++)?\x00)"

_STRICT_OPTIONS = """map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',
                         'columnNameOfCorruptRecord', 'corrupt')"""


def with_parsed_column(df: DataFrame, name: str, parse_expr: str) -> DataFrame:
    """Add the column ``name`` computed by ``parse_expr``, an expression built by this module."""
    # A projection would be inlined into every filter on the column, parsing the text again each
    # time. A single-row generator is evaluated only once.
    return df.selectExpr("*", f"explode(array({parse_expr})) AS {name}")


def parse(text: str, data_type: str) -> str:
    """Parse ``text`` as ``data_type``; null unless it is exactly one JSON value of that type."""
    wrapped = f"try_parse_json(concat('[', {text}, ',', xxhash64({text}), ']'))"
    is_single_value = f"try_variant_get(wrapped, '$[1]', 'bigint') = xxhash64({text})"
    value = f"try_variant_get(wrapped, '$[0]', '{data_type}')"
    return let("wrapped", wrapped, f"if({is_single_value}, {value}, null)")


def parse_object(text: str, fields: Iterable[str]) -> str:
    """Parse a JSON object into a struct of VARIANT ``fields``; null for any other input."""
    return parse(text, variant_struct_type(fields))


def parse_entries(text: str, fields: Sequence[str]) -> str:
    """Parse a JSON array of objects into structs of string ``fields``; null for any other input.

    ``from_json`` is several times faster than VARIANT and is correct for strings, integers and
    booleans. In the rare case that a field may hold another type, parsing falls back to VARIANT.
    """
    values = ", ".join(f"entries.`{field}`" for field in fields)
    has_marker = " OR ".join(f"contains(joined, '{marker}')" for marker in "[{.")
    needs_variant = let(
        "joined",
        f"concat_ws(char(0), '', {values}, '')",
        f"({has_marker}) AND joined RLIKE r'{_NEEDS_VARIANT_PATTERN}'",
    )
    with_fallback = (
        f"if({needs_variant}, {_parse_entries_with_variant(text, fields)}, entries)"
    )
    return let("entries", _parse_entries_with_from_json(text, fields), with_fallback)


def compact_json(value: str) -> str:
    """Serialize a VARIANT as JSON with sorted keys and no whitespace or trailing decimal zeros."""
    return _normalize_json(f"to_json({value})")


def to_stored_text(value: str) -> str:
    """Serialize a VARIANT for storage: strings unchanged, other types via :func:`compact_json`.

    JSON null becomes the string ``null``, which distinguishes it from a missing field.
    """
    return f"coalesce({_string_or_null(value)}, {compact_json(value)})"


def as_text(value: str) -> str:
    """Like :func:`to_stored_text`, but map JSON null to SQL null. The number 10 equals "10"."""
    return f"coalesce({_string_or_null(value)}, {_normalize_json(f'cast({value} AS string)')})"


def type_name(value: str) -> str:
    """Return the JSON type of a VARIANT: string, number, boolean, null, array or object."""
    return f"""CASE substring_index(schema_of_variant({value}), '<', 1)
        WHEN 'STRING' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'VOID' THEN 'null'
        WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number' END"""


def variant_struct_type(fields: Iterable[str]) -> str:
    """Return the DDL type of a struct whose fields are all VARIANT."""
    return "struct<" + ", ".join(f"`{field}`: variant" for field in fields) + ">"


def let(name: str, value: str, body: str) -> str:
    """Bind ``name`` to ``value`` within ``body``, so that ``value`` is evaluated only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _parse_entries_with_from_json(text: str, fields: Sequence[str]) -> str:
    entry_type = "struct<" + ", ".join(f"`{field}`: string" for field in fields) + ">"
    wrapped = f"""from_json(
        concat('{{"both":[', {text}, ',[{{"{fields[0]}":"', xxhash64({text}), '"}}]]}}'),
        'both array<array<{entry_type}>>, corrupt string', {_STRICT_OPTIONS})"""
    is_single_value = (
        f"get(get(wrapped.both, 1), 0).`{fields[0]}` = string(xxhash64({text}))"
    )
    has_no_nulls = "forall(get(wrapped.both, 0), entry -> entry IS NOT NULL)"
    is_valid = f"wrapped.corrupt IS NULL AND {is_single_value} AND {has_no_nulls}"
    return let("wrapped", wrapped, f"if({is_valid}, wrapped.both[0], null)")


def _parse_entries_with_variant(text: str, fields: Sequence[str]) -> str:
    values = ", ".join(f"entry.`{field}`" for field in fields)
    struct_args = ", ".join(f"'{field}', texts[{i}]" for i, field in enumerate(fields))
    texts = f"transform(array({values}), value -> {as_text('value')})"
    variants = (
        f"try_cast(try_parse_json({text}) AS array<{variant_struct_type(fields)}>)"
    )
    return f"transform({variants}, entry -> {let('texts', texts, f'named_struct({struct_args})')})"


def _string_or_null(value: str) -> str:
    # Strings are the only JSON type that can be cast to binary.
    return f"cast(try_cast({value} AS binary) AS string)"


def _normalize_json(json: str) -> str:
    """Normalize Spark's JSON to the stored key order and escapes. Most inputs need no change."""
    # Temporarily replace escaped backslashes with NUL, which never occurs in JSON text, so that
    # the characters after them are not mistaken for an escape sequence.
    lowercased = rf"replace({_sort_keys_by_code_point('json')}, r'\\', char(0))"
    for code_point in map(ord, _HEX_LETTER_CONTROL_CHARS):
        lowercased = (
            rf"replace({lowercased}, r'\u{code_point:04X}', r'\u{code_point:04x}')"
        )
    # In UTF-8, the characters from U+E000 to U+FFFF begin with the byte 0xEE or 0xEF.
    markers = (r"binary(r'\u')", "X'EE'", "X'EF'")
    needs_change = " OR ".join(
        f"contains(binary(json), {marker})" for marker in markers
    )
    normalized = rf"if({needs_change}, replace({lowercased}, char(0), r'\\'), json)"
    for character in _ESCAPED_CHARACTERS:
        needs_change += f" OR contains(json, '{character}')"
        normalized = rf"replace({normalized}, '{character}', r'\u{ord(character):04x}')"
    return let("json", json, f"if({needs_change}, {normalized}, json)")


def _sort_keys_by_code_point(json: str) -> str:
    """Sort JSON object keys by Unicode code point.

    Spark sorts by UTF-16 code unit, which puts supplementary characters such as emoji before
    U+E000 to U+FFFF. To correct this, temporarily prefix each with two U+FFFF and sort again.
    """
    escaped = rf"regexp_replace({json}, r'\x{{FFFF}}', '$0 ')"
    prefixed = (
        rf"regexp_replace({escaped}, r'[\x{{10000}}-\x{{10FFFF}}]', '\uFFFF\uFFFF$0')"
    )
    sorted_json = f"to_json(from_json({prefixed}, 'variant'))"
    return rf"regexp_replace({sorted_json}, r'\x{{FFFF}}{{2}}|(\x{{FFFF}}) ', '$1')"
