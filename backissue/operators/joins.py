"""Joins for skewed keys and for inputs of very different sizes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Any key outside the 1,000 most frequent has at most 0.1% of the rows.
_MAX_HOT_KEYS = 1000

# Target rows per salt bucket. Skew detection is skipped for inputs that fit in one bucket.
_ROWS_PER_SALT = 5000
_BYTES_PER_ROW = 100

# Maximum number of 64-bit words (one per row) in a Bloom filter, regardless of the key count.
_BLOOM_FILTER_WORDS = 1 << 21


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    *,
    spread_by: str,
    rows_per_salt: int = _ROWS_PER_SALT,
) -> DataFrame:
    """Run a skew-tolerant ``df.join(lookup, key, how)``, where ``lookup`` has few rows per key.

    ``how`` is inner, left, left_semi or left_anti. ``lookup`` is broadcast if it is within the
    session's threshold. Otherwise the keys of ``df`` are counted first, which costs an extra scan,
    and each hot key is salted with the hash of the ``spread_by`` expression. AQE cannot replace
    this, as it skips skew handling when one side of a join comes directly from an aggregate.
    """
    if is_broadcastable(lookup):
        return df.join(F.broadcast(lookup), key, how)
    if _estimate_size_bytes(df) <= rows_per_salt * _BYTES_PER_ROW:
        return df.join(lookup, key, how)

    counts = (
        df.groupBy(F.col(key).alias("_hot_key"))
        .count()
        .where(f"count > {rows_per_salt}")
    )
    hot_keys = counts.orderBy(F.desc("count"), "_hot_key").limit(_MAX_HOT_KEYS)
    salt_counts = F.broadcast(
        hot_keys.selectExpr("_hot_key", f"count DIV {rows_per_salt} + 1 AS _n_salts")
    )

    def add_salt(side: DataFrame, salt_expr: str) -> DataFrame:
        joined = side.join(salt_counts, F.expr(f"{key} <=> _hot_key"), "left")
        return joined.selectExpr("*", f"{salt_expr} AS _salt").drop(
            "_hot_key", "_n_salts"
        )

    salted = add_salt(df, f"pmod(xxhash64({spread_by}), nvl(_n_salts, 1))")
    replicated = add_salt(lookup, "explode(sequence(0L, nvl(_n_salts, 1) - 1))")
    return salted.join(replicated, [key, "_salt"], how).drop("_salt")


def filter_by_keys(df: DataFrame, keys: DataFrame, exactly: bool = False) -> DataFrame:
    """Return the rows of ``df`` that match ``keys``, allowing false positives unless ``exactly``.

    Nearly all non-matching rows are dropped during the scan and are never shuffled.
    """
    if is_broadcastable(keys):
        return df.join(keys, keys.columns, "left_semi")
    candidates, _ = split_by_bloom_filter(df, keys)
    return candidates.join(keys, keys.columns, "left_semi") if exactly else candidates


def anti_join(
    df: DataFrame, keys: DataFrame, false_positives: DataFrame | None = None
) -> DataFrame:
    """Return the rows of ``df`` with no match in ``keys``, shuffling very few of them.

    If ``keys`` is too large to broadcast, a second scan recovers the Bloom filter's false
    positives. It is skipped if ``false_positives`` lists all their keys and can be broadcast.
    """
    if is_broadcastable(keys):
        return df.join(keys, keys.columns, "left_anti")
    if false_positives is not None and is_broadcastable(false_positives):
        _, unmatched = split_by_bloom_filter(df, keys, false_positives)
        return unmatched
    candidates, unmatched = split_by_bloom_filter(df, keys)
    return unmatched.unionByName(candidates.join(keys, keys.columns, "left_anti"))


def split_by_bloom_filter(
    df: DataFrame, keys: DataFrame, false_positives: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows that may match ``keys`` and rows that cannot.

    Broadcasts a single-hash Bloom filter. Its size is capped, so the false positive rate rises as
    the keys reach hundreds of millions. ``false_positives`` holds keys known not to match.
    """
    hash_sql = f"xxhash64({', '.join(keys.columns)})"
    word_index = F.expr(f"pmod({hash_sql} >> 6, {_BLOOM_FILTER_WORDS})")
    bit_index = f"int({hash_sql} & 63)"
    bloom_filter = keys.groupBy(word_index.alias("_word")).agg(
        F.expr(f"bit_or(1L << {bit_index}) AS _bits")
    )
    joined = df.withColumn("_word", word_index).join(
        F.broadcast(bloom_filter), "_word", "left"
    )
    may_match = F.expr(f"getbit(_bits, {bit_index}) <=> 1")
    if false_positives is not None:
        joined = with_match_flag(
            joined, false_positives, "_is_false_hit", null_safe=True
        )
        may_match &= ~F.col("_is_false_hit")
    return tuple(
        joined.where(condition).select(df.columns)
        for condition in (may_match, ~may_match)
    )


def with_match_flag(
    df: DataFrame, keys: DataFrame, name: str, null_safe: bool = False
) -> DataFrame:
    """Add the flag ``name`` for rows that match ``keys``. Duplicate keys do not duplicate rows."""
    matches = keys.alias("other")
    for column in keys.columns:
        outer_key = F.col(f"own.{column}").outer()
        inner_key = F.col(f"other.{column}")
        # Spark filters null keys out of a semi-join. Doing the same lets both reuse one broadcast.
        is_equal = (
            outer_key.eqNullSafe(inner_key)
            if null_safe
            else inner_key.isNotNull() & (outer_key == inner_key)
        )
        matches = matches.where(is_equal)
    return df.alias("own").withColumn(name, matches.exists())


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the planner's size estimate is within the session's broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return _estimate_size_bytes(df) <= threshold


def _estimate_size_bytes(df: DataFrame) -> int:
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
