"""Operators shared by the response logs of all three endpoints."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from backissue.operators.joins import (
    is_broadcastable,
    lookup_join,
    filter_by_keys,
    split_by_bloom_filter,
)
from backissue.operators.keyed import first_per_key, last_per_key

# Chronological sort order of the responses to a request.
RESPONSE_ORDER = ("fetched_at", "response_id")

_RECENT_CYCLES_TO_PROBE = 3

# Compare cycles with their predecessors in ranges of this many ids, to bound window partition size.
_CYCLES_PER_RANGE = 1 << 16


def deduplicate_response_metadata(responses: DataFrame) -> DataFrame:
    """Deduplicate by ``response_id``. Intended for rows whose body has been dropped."""
    return responses.dropDuplicates(["response_id"])


def deduplicate_responses(responses: DataFrame) -> DataFrame:
    """Deduplicate by ``response_id``, shuffling only the bodies of the few possible duplicates."""
    duplicate_ids = (
        responses.groupBy("response_id").count().where("count > 1").drop("count")
    )
    possible_duplicates, unique_responses = split_by_bloom_filter(
        responses, duplicate_ids
    )
    return unique_responses.union(deduplicate_response_metadata(possible_duplicates))


def has_no_body() -> Column:
    """Return a predicate for a null or empty body, which indicates a transport failure."""
    return F.expr("nvl(body, '') = ''")


def get_earliest_responses(responses: DataFrame) -> DataFrame:
    """Return the earliest response for each ``request_id``."""
    return first_per_key(responses, ["request_id"], RESPONSE_ORDER)


def get_latest_responses(responses: DataFrame) -> DataFrame:
    """Return the latest response for each ``request_id``."""
    return last_per_key(responses, ["request_id"], RESPONSE_ORDER)


def join_earliest_response(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Left-join ``requests`` to the earliest response for each ``request_id``.

    A small set of requests filters the log map-side. For a large set, the earliest responses are
    first selected using only ids and timestamps, so that only their bodies are sorted and shuffled.
    """
    ids = requests.select("request_id")
    if not is_broadcastable(ids):
        metadata = filter_by_keys(responses.select("request_id", *RESPONSE_ORDER), ids)
        ids = get_earliest_responses(metadata).select("response_id")
    # If the responses were broadcast, the few tasks that read the requests would parse them all.
    earliest_responses = get_earliest_responses(filter_by_keys(responses, ids)).hint(
        "merge"
    )
    return requests.join(earliest_responses, "request_id", "left")


def count_attempts_until_success(flagged_responses: DataFrame) -> DataFrame:
    """Count ``n_attempts`` per ``request_id``, up to and including the first ``is_good`` response.

    ``response_id`` identifies that response. If none succeeded, it is null and all responses count.
    """
    sort_key = F.struct(*RESPONSE_ORDER).alias("place")
    attempts = deduplicate_response_metadata(
        flagged_responses.select("request_id", "response_id", "is_good", sort_key)
    )
    first_successes = (
        attempts.where("is_good")
        .groupBy("request_id")
        .agg(F.min("place").alias("stop"))
    )
    joined = lookup_join(
        attempts, first_successes, "request_id", "left", spread_by="response_id"
    )
    attempts_by_request = joined.where("stop IS NULL OR place <= stop").groupBy(
        "request_id"
    )
    return attempts_by_request.agg(
        F.count("*").alias("n_attempts"), F.max("stop.response_id").alias("response_id")
    )


def filter_by_cycle(df: DataFrame, cycle_id: int | None) -> DataFrame:
    """Return the rows of one cycle, or no rows if ``cycle_id`` is None."""
    return df.where(F.col("cycle_id") == F.lit(cycle_id))


def map_identical_cycles(responses: DataFrame) -> DataFrame:
    """Map each ``cycle_id`` to a ``source_id``: itself, or an earlier cycle with the same bodies.

    Only digests are shuffled. Cycles are matched only within the same input partition, so a body
    that stays the same for years does not become a hot key.
    """
    digests = responses.selectExpr(
        "cycle_id", "spark_partition_id() AS split", "unhex(sha2(body, 256)) AS digest"
    )
    cycles = digests.groupBy("cycle_id").agg(
        F.expr("min(split) AS split"),
        F.expr("sort_array(collect_set(digest)) AS digests"),
    )
    return cycles.selectExpr(
        "cycle_id", "min(cycle_id) OVER (PARTITION BY split, digests) AS source_id"
    )


def filter_changed_cycles(cycles: DataFrame) -> DataFrame:
    """Keep cycles whose ``source_id`` differs from the previous one, and the first of each range."""
    window_spec = f"PARTITION BY cycle_id DIV {_CYCLES_PER_RANGE} ORDER BY cycle_id"
    with_previous = cycles.selectExpr(
        "*", f"lag(source_id) OVER ({window_spec}) AS previous_id"
    )
    return with_previous.where("NOT source_id <=> previous_id").drop("previous_id")


def find_latest_cycle_id(responses: DataFrame, parsed: DataFrame) -> int | None:
    """Return the maximum ``cycle_id`` in ``parsed``, which is derived from ``responses``.

    It is nearly always one of the most recent cycles, so these are probed one by one. The rest of
    the log is parsed only if none of them yields any rows.
    """
    cycles = responses.select("cycle_id").distinct().orderBy(F.desc("cycle_id"))
    recent_ids = [row.cycle_id for row in cycles.take(_RECENT_CYCLES_TO_PROBE)]
    for cycle_id in recent_ids:
        if not filter_by_cycle(parsed, cycle_id).isEmpty():
            return cycle_id
    if len(recent_ids) < _RECENT_CYCLES_TO_PROBE:
        return None
    return (
        parsed.where(F.col("cycle_id") < recent_ids[-1])
        .agg(F.max("cycle_id"))
        .first()[0]
    )
