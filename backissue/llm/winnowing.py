"""Find benchmark passages in training documents by winnowing, with built-in functions only.

A window of ``n`` words contains ``n - k + 1`` k-grams, and their minimum hash is its fingerprint
(Schleimer, Wilkerson and Aiken, "Winnowing", 2003). Equal windows have equal fingerprints, so a
join on the fingerprint finds every shared window. Adjacent windows usually share a fingerprint,
so there is only about one for every five words. Each hit is then extended to the windows that
selected it, and these are compared word for word, so hash collisions do not affect the result.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from backissue.llm.scratch import materialize
from backissue.operators.joins import lookup_join

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_BYTES_PER_ROW = 64


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    k: int = 5,
    min_percent: int = 5,
    max_broadcast_bytes: int = 64 << 20,
) -> DataFrame:
    """Return one row per ``doc_id`` describing its overlap with ``benchmark`` (item_id, text).

    A window is ``window`` consecutive words of an item, or all words of a shorter item. Letters
    A to Z are lower-cased, and words are split on non-alphanumeric ASCII characters.

    ``spans`` holds the zero-based ``start`` and the ``length``, in words, of every matched window,
    and ``n_hit`` counts the words they cover. ``item_ids`` lists the matched items. A document is
    ``contaminated`` if matches cover at least ``min_percent`` of its ``n_words``.

    A null text has no words, and an empty benchmark matches nothing. Duplicate rows count once.
    An item with a null id still matches, but is left out of ``item_ids``.

    If the benchmark's fingerprints fit in ``max_broadcast_bytes``, documents are scanned once and
    no text is shuffled. The threshold affects only the query plan, not the result.
    """
    windows = materialize(_build_item_windows(benchmark, window, k).distinct()).rows
    stats = windows.agg(
        F.collect_set("length").alias("lengths"),
        (F.count_distinct("fingerprint") * _BYTES_PER_ROW).alias("print_bytes"),
        F.sum(F.octet_length("passage") + _BYTES_PER_ROW).alias("window_bytes"),
    ).first()

    texts = docs.select("doc_id", _words("text").alias("words"))
    benchmark_fingerprints = windows.select(
        "fingerprint", F.lit(True).alias("is_hit")
    ).distinct()
    find_seeds = (
        _find_seeds_by_broadcast
        if stats.print_bytes <= max_broadcast_bytes
        else _find_seeds_by_shuffle
    )
    candidates = _extend_seeds(
        find_seeds(texts, benchmark_fingerprints, sorted(stats.lengths) or [window], k),
        k,
    )

    passages = windows.select("passage", "item_id", F.lit(True).alias("is_match"))
    if (stats.window_bytes or 0) <= max_broadcast_bytes:
        matches = candidates.join(F.broadcast(passages), "passage", "left")
    else:
        matches = lookup_join(
            materialize(candidates).rows,
            passages,
            "passage",
            "left",
            spread_by="doc_id",
        )

    doc_matches = matches.groupBy("doc_id").agg(
        F.expr("bigint(max(n_words)) AS n_words"),
        F.expr(
            "sort_array(collect_set(if(is_match, struct(start, length), NULL))) AS spans"
        ),
        F.expr("sort_array(collect_set(item_id)) AS item_ids"),
    )
    coverage = doc_matches.withColumn("n_hit", _span_union_length("spans"))
    return coverage.withColumn(
        "contaminated", F.expr(f"n_hit > 0 AND 100 * n_hit >= {min_percent} * n_words")
    )


def _words(column: str) -> Column:
    lowered = F.translate(
        F.nvl(column, F.lit("")), _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower()
    )
    return F.regexp_extract_all(lowered, F.lit(WORD_PATTERN), 0)


def _kgram_hashes_sql(k: int) -> str:
    """Return SQL that hashes the k-gram starting at each word. The last k - 1 are never used."""
    next_words = "".join(f", get(words, i + {offset})" for offset in range(1, k))
    return f"transform(words, (word, i) -> xxhash64(word{next_words}))"


def _build_item_windows(benchmark: DataFrame, window: int, k: int) -> DataFrame:
    """Return every window of every benchmark item, with its fingerprint.

    The hash ignores nulls, so the first k-gram of an item shorter than k is the whole item.
    """
    items = benchmark.select("item_id", _words("text").alias("words")).where(
        "size(words) > 0"
    )
    hashed = items.selectExpr(
        "*",
        f"least(size(words), {window}) AS length",
        f"{_kgram_hashes_sql(k)} AS hashes",
    )
    windows = hashed.selectExpr(
        "*", "explode(sequence(1, size(words) - length + 1)) AS at"
    )
    return windows.selectExpr(
        "item_id",
        "length",
        f"array_min(slice(hashes, at, greatest(length - {k} + 1, 1))) AS fingerprint",
        "array_join(slice(words, at, length), ' ') AS passage",
    )


def _select_fingerprints(texts: DataFrame, lengths: Sequence[int], k: int) -> DataFrame:
    """For each length, emit a row wherever the sliding window selects a new k-gram.

    Ties go to the leftmost hash. Every text has a row with ``start`` 0 for each length.
    """
    gram_sizes = {min(length, k) for length in lengths}
    hashed = texts.selectExpr(
        "*", *(f"{_kgram_hashes_sql(n)} AS hashes_{n}" for n in gram_sizes)
    )
    windows = hashed.withColumn("length", F.explode(F.lit(lengths))).selectExpr(
        "*", "explode(sequence(0, greatest(size(words) - length, 0))) AS start"
    )

    def get_hashes(length: int, offset: int) -> list[Column]:
        n = min(length, k)
        return [
            F.get(f"hashes_{n}", F.col("start") + i)
            for i in range(offset, length - n + 1)
        ]

    def selects_new_kgram(length: int) -> Column:
        outgoing, *overlap, incoming = get_hashes(length, -1)
        return (
            (outgoing <= _least(overlap)) | (incoming < _least(overlap))
            if overlap
            else F.lit(True)
        )

    def select_by_length(values: list[Column]) -> Column:
        cases = [(F.col("length") == n, value) for n, value in zip(lengths, values)]
        return reduce(lambda acc, case: acc.when(*case), cases[1:], F.when(*cases[0]))

    changes = windows.where(
        (F.col("start") == 0)
        | select_by_length([selects_new_kgram(n) for n in lengths])
    )
    fingerprint = select_by_length([_least(get_hashes(n, 0)) for n in lengths]).alias(
        "fingerprint"
    )
    return changes.select("doc_id", "words", "length", "start", fingerprint)


def _least(values: list[Column]) -> Column:
    return F.least(*values) if len(values) > 1 else values[0]


def _find_seeds_by_broadcast(
    texts: DataFrame, wanted: DataFrame, lengths: Sequence[int], k: int
) -> DataFrame:
    """Return the fingerprint hits with their text's words, keeping at least one row per text."""
    flagged = _select_fingerprints(texts, lengths, k).join(
        F.broadcast(wanted), "fingerprint", "left"
    )
    return flagged.where("is_hit OR start = 0")


def _find_seeds_by_shuffle(
    texts: DataFrame, wanted: DataFrame, lengths: Sequence[int], k: int
) -> DataFrame:
    """Find seeds for a large benchmark: shuffle only fingerprints, then join hits to the texts."""
    fingerprints = materialize(
        _select_fingerprints(texts, lengths, k).drop("words")
    ).rows
    hits = lookup_join(fingerprints, wanted, "fingerprint", spread_by="doc_id, start")
    seeds = hits.groupBy("doc_id").agg(
        F.expr("collect_set(struct(length, start, is_hit)) seeds")
    )
    joined = texts.join(seeds, texts["doc_id"].eqNullSafe(seeds["doc_id"]), "left")
    return joined.select(texts["doc_id"], "words", F.inline_outer("seeds"))


def _extend_seeds(seeds: DataFrame, k: int) -> DataFrame:
    """Return the ``passage`` of each window that may have selected a hit, or null for non-hits."""
    last_start = f"least(start + greatest(length - {k}, 0), size(words) - length)"
    starts = (
        f"if(is_hit AND start <= {last_start}, sequence(start, {last_start}), NULL)"
    )
    windows = seeds.selectExpr(
        "doc_id", "words", "length", f"explode_outer({starts}) AS at"
    )
    return windows.selectExpr(
        "doc_id",
        "size(words) AS n_words",
        "at AS start",
        "length",
        "array_join(slice(words, at + 1, length), ' ') AS passage",
    )


def _span_union_length(spans: str) -> Column:
    """Return the length of the union of the spans, which must be sorted by start."""

    def merge_span(acc: Column, span: Column) -> Column:
        end = F.greatest(acc["end"], span["start"] + span["length"])
        n_new = end - F.greatest(acc["end"], span["start"])
        return F.struct((acc["n"] + n_new).alias("n"), end.alias("end"))

    return F.aggregate(spans, F.expr("struct(0L AS n, 0 AS end)"), merge_span)["n"]
