"""Parse booleans, numbers, hyperlinks and words from string columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_HREF_PATTERN = r'href="([^"]*)"'
_MARKUP_PATTERN = r"<[^<>]*>|&#?\w+;"
_WORD_PATTERN = r"\p{L}[\p{L}\p{M}]+"


def parse_boolean(column: str) -> Column:
    """Return true for ``1`` or ``true``, false for ``0`` or ``false``, and null otherwise."""
    text = F.col(column)
    return F.when(text.isin("1", "true"), True).when(text.isin("0", "false"), False)


def parse_unsigned_int(
    text: Column, data_type: str, max_digits: int | None = None
) -> Column:
    """Parse a string of ASCII digits; return null for any other input or if it is too large."""
    return F.when(
        text.rlike(rf"\A[0-9]{{1,{max_digits or ''}}}\z"), text.try_cast(data_type)
    )


def extract_hrefs(html_col: str) -> Column:
    """Extract the value of every ``href="..."`` attribute, in document order."""
    return F.regexp_extract_all(html_col, F.lit(_HREF_PATTERN), 1)


def normalize_url(href_col: str, base_url: str) -> Column:
    """Strip the query string and fragment, and prefix root-relative paths with ``base_url``."""
    url = F.substring_index(F.substring_index(href_col, "?", 1), "#", 1)
    return F.when(url.startswith("/"), F.concat(F.lit(base_url), url)).otherwise(url)


def extract_distinct_words(*columns: str) -> Column:
    """Extract the distinct lowercase words across the given HTML columns, ignoring markup."""
    plain_text = F.regexp_replace(F.concat_ws(" ", *columns), _MARKUP_PATTERN, " ")
    return F.array_distinct(
        F.regexp_extract_all(F.lower(plain_text), F.lit(_WORD_PATTERN), 0)
    )
