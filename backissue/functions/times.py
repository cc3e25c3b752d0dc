"""Timestamp expressions. All use TIMESTAMP_NTZ, so the session time zone has no effect."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"

# The API's two timestamp formats: yyyy-MM-dd HH:mm:ss and yyyyMMddHHmm.
_DATETIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"
_RELEASE_DATE_PATTERN = r"\A(?!0000)(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)\z"


def parse_datetime(column: str) -> Column:
    """Strictly parse a ``yyyy-MM-dd HH:mm:ss`` column; malformed or invalid values become null."""
    text = F.col(column)
    return F.when(text.rlike(_DATETIME_PATTERN), text.try_cast("timestamp_ntz"))


def parse_release_date(column: str) -> Column:
    """Strictly parse a ``yyyyMMddHHmm`` column; malformed or invalid values become null."""
    text = F.col(column)
    formatted = F.regexp_replace(text, _RELEASE_DATE_PATTERN, "$1-$2-$3 $4:$5:00")
    return F.when(
        text.rlike(_RELEASE_DATE_PATTERN), formatted.try_cast("timestamp_ntz")
    )


def seconds_between(start_col: str, end_col: str) -> Column:
    """Return the seconds elapsed between two timestamp columns, including the fractional part."""
    return F.expr(f"cast(cast({end_col} - {start_col} AS decimal(20, 6)) AS double)")


def time_bucket(time_col: str, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width, epoch-aligned bucket that contains a timestamp."""
    return F.expr(
        f"cast(floor(cast({time_col} - {_EPOCH} AS decimal(20, 6)) / {bucket_seconds}) AS bigint)"
    )


def time_bucket_start(bucket: Column, bucket_seconds: int) -> Column:
    """Return the start timestamp of a bucket from :func:`time_bucket`."""
    return F.expr(_EPOCH) + (bucket * bucket_seconds).cast("interval second")


def local_time_text(utc_col: str, time_zone: str) -> Column:
    """Format a UTC time as ``yyyy-MM-dd HH:mm:ss``, using ``time_zone``'s offset at that time."""
    local_time = F.convert_timezone(F.lit("UTC"), F.lit(time_zone), utc_col)
    # date_format would convert through the session time zone and shift times in its DST gaps.
    return F.substring_index(local_time.cast("string"), ".", 1)
