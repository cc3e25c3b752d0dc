"""Exact word co-occurrence counts: the number of texts that contain both words of a pair.

Word pairs far outnumber word occurrences, so only candidate pairs are materialized as rows. For
each word, a batch of texts emits one packed array of its partners, the more frequent words that
co-occur with it. The arrays are shuffled by word, so a single task computes that word's final
counts. The partition count is derived from the number of pairs. Words are split across a few
passes, so that only one pass's shuffle data is on disk at a time.
"""

import math
import sys
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from backissue.session import shuffles_freed, spool, spooled

# Pickle this module by value, so the executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A pair takes two or four bytes. A word occurrence takes more, so a task gets fewer of them.
_ROWS_PER_TASK = 16_000_000
_ROWS_PER_USE = 8

# Each pass scans all texts, so it needs many tasks or pairs, and several pairs per word
# occurrence, to be worthwhile.
_MIN_TASKS_PER_PASS = 32
_MIN_PAIRS_PER_PASS = 64_000_000
_MIN_PAIRS_PER_USE = 8

# A task emits or counts about this many pairs at a time, for any text length or word frequency.
_PAIRS_PER_STEP = 250_000

# One occurrence of a word in a text. Its partners are the next ``n_partners`` records.
_USE = np.dtype([("word_no", "<i4"), ("n_texts", "<u4"), ("n_partners", "<i4")])


def count_cooccurrences(
    uses: DataFrame,
    n_uses: int,
    min_texts: int,
    min_similarity: float,
    rows_per_task: int = _ROWS_PER_TASK,
) -> DataFrame:
    """Return ``a_no``, ``b_no`` and ``n_both`` for a superset of the similar word pairs.

    ``uses`` has about ``n_uses`` distinct rows of ``text_no``, ``word_no`` and the word's document
    frequency ``n_texts``. Words are numbered by ascending frequency. Two words are similar if they
    share at least ``min_texts`` texts and have a Jaccard similarity of at least ``min_similarity``.
    """
    spark = uses.sparkSession

    def get_partition_count(n_rows: float) -> int:
        return max(
            spark.sparkContext.defaultParallelism, math.ceil(n_rows / rows_per_task)
        )

    word_lists = uses.repartition(
        get_partition_count(_ROWS_PER_USE * n_uses), "text_no"
    ).mapInArrow(
        partial(_build_word_lists, min_similarity),
        "uses binary, n_pairs long, last_no int",
    )
    with spooled(word_lists) as (texts, _):
        n_pairs, max_word_no = texts.selectExpr(
            "nvl(sum(n_pairs), 0)", "nvl(max(last_no), 0)"
        ).first()
        number_type = np.min_scalar_type(max_word_no)
        pairs_per_pass = min(_MIN_TASKS_PER_PASS * rows_per_task, _MIN_PAIRS_PER_PASS)
        n_passes = n_pairs // max(pairs_per_pass, _MIN_PAIRS_PER_USE * n_uses) + 1
        results = []
        for pass_no in range(n_passes):
            partners = texts.select("uses").mapInArrow(
                partial(_collect_cooccurring_words, pass_no, n_passes, number_type),
                "a_no int, n_texts long, b_nos binary",
            )
            by_word = partners.repartition(
                get_partition_count(n_pairs / n_passes), "a_no"
            )
            candidates = by_word.sortWithinPartitions("a_no").mapInArrow(
                partial(_count_candidate_pairs, min_texts, min_similarity, number_type),
                "a_no int, b_no int, n_both long",
            )
            with shuffles_freed(spark):
                results.append(spool(candidates)[0])
    return reduce(DataFrame.union, results)


def _build_word_lists(
    min_similarity: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit a row per text in the partition, with ``uses`` sorted from rarest word to ``last_no``.

    A word's partners are the later words in that list that are not too frequent to be similar.
    """
    if not (batches := list(batches)):
        return
    table = pa.Table.from_batches(batches)
    text_nos = table["text_no"].combine_chunks().dictionary_encode()
    # Put the text index in the key's upper 32 bits, so one sort and one search cover all texts.
    text_keys = text_nos.indices.to_numpy().astype(np.int64) << 32
    word_nos = table["word_no"].to_numpy()
    doc_freqs = table["n_texts"].to_numpy()
    order = np.argsort(text_keys | word_nos)
    text_keys = text_keys[order]
    doc_freqs = doc_freqs[order]
    # Round up to keep pairs that are exactly at the threshold.
    max_freqs = np.minimum(np.ceil(doc_freqs / min_similarity), doc_freqs.max()).astype(
        np.int64
    )
    partner_ends = np.searchsorted(
        text_keys | doc_freqs, text_keys | max_freqs, side="right"
    )

    uses = np.empty(len(order), _USE)
    uses["word_no"], uses["n_texts"] = word_nos[order], doc_freqs
    uses["n_partners"] = partner_ends - np.arange(1, len(uses) + 1)
    starts = _find_run_starts(text_keys)
    yield pa.record_batch(
        {
            "uses": _pack_values(uses, starts),
            "n_pairs": np.add.reduceat(uses["n_partners"], starts, dtype=np.int64),
            "last_no": np.maximum.reduceat(uses["word_no"], starts),
        }
    )


def _collect_cooccurring_words(
    pass_no: int,
    n_passes: int,
    number_type: np.dtype,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Emit each word assigned to this pass, with its partners in a batch of texts as ``b_nos``."""
    for batch in batches:
        uses = np.frombuffer(b"".join(batch["uses"].to_pylist()), _USE)
        word_nos = uses["word_no"].astype(number_type)
        indices = np.flatnonzero(
            (uses["word_no"] % n_passes == pass_no) & (uses["n_partners"] > 0)
        )
        if not len(indices):
            continue
        indices = indices[np.argsort(word_nos[indices], kind="stable")]
        chunk_ids = (
            np.cumsum(uses["n_partners"][indices], dtype=np.int64) // _PAIRS_PER_STEP
        )
        for chunk_indices in np.split(indices, _find_run_starts(chunk_ids)[1:]):
            lengths = uses["n_partners"][chunk_indices]
            starts = np.cumsum(lengths) - lengths
            partner_indices = np.repeat(chunk_indices + 1 - starts, lengths)
            partner_indices += np.arange(len(partner_indices))
            word_starts = _find_run_starts(word_nos[chunk_indices])
            yield pa.record_batch(
                {
                    "a_no": uses["word_no"][chunk_indices[word_starts]],
                    "n_texts": uses["n_texts"][chunk_indices[word_starts]].astype(
                        np.int64
                    ),
                    "b_nos": _pack_values(
                        word_nos[partner_indices], starts[word_starts]
                    ),
                }
            )


def _count_candidate_pairs(
    min_texts: int,
    min_similarity: float,
    number_type: np.dtype,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Emit the total count of each candidate pair. The input must be sorted by ``a_no``."""

    def count_by_word() -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        columns = (
            [c.to_numpy(zero_copy_only=False).tolist() for c in b.columns]
            for b in batches
        )
        rows = (row for values in columns for row in zip(*values))
        for (a_no, n_texts), group in groupby(rows, itemgetter(0, 1)):
            b_nos, n_both = _count_values(map(itemgetter(2), group), number_type)
            # A partner is at least as frequent as the word, so this is an upper bound on Jaccard.
            is_candidate = (n_both >= min_texts) & (
                n_both / (2 * n_texts - n_both) >= min_similarity
            )
            yield a_no, b_nos[is_candidate], n_both[is_candidate]

    for word_counts in batched(count_by_word(), 256):
        a_nos, b_nos, n_both = zip(*word_counts)
        yield pa.record_batch(
            {
                "a_no": np.repeat(np.int32(a_nos), list(map(len, b_nos))),
                "b_no": np.concatenate(b_nos),
                "n_both": np.concatenate(n_both),
            }
        )


def _count_values(
    arrays: Iterable[bytes], number_type: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in the packed arrays, and their counts."""
    values = np.empty(0, np.int32)
    counts = np.empty(0, np.int64)
    for chunk in _concat_in_chunks(arrays, _PAIRS_PER_STEP * number_type.itemsize):
        prev_values, extra_counts = values, counts - 1
        combined = np.concatenate(
            [prev_values, np.frombuffer(chunk, number_type)], dtype=np.int32
        )
        values, counts = np.unique(combined, return_counts=True)
        counts[values.searchsorted(prev_values)] += extra_counts
    return values, counts


def _concat_in_chunks(arrays: Iterable[bytes], n_bytes: int) -> Iterator[bytearray]:
    """Concatenate the arrays into chunks of about ``n_bytes``."""
    chunk = bytearray()
    for array in arrays:
        if len(chunk) >= n_bytes:
            yield chunk
            chunk = bytearray()
        chunk += array
    yield chunk


def _pack_values(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Split ``values`` at ``starts`` into binary values, avoiding Spark's per-element overhead."""
    offsets = pa.array(np.append(starts, len(values)) * values.itemsize, pa.int32())
    buffers = [None, offsets.buffers()[1], pa.py_buffer(values.view(np.uint8))]
    return pa.Array.from_buffers(pa.binary(), len(starts), buffers)


def _find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(np.append(True, values[1:] != values[:-1]))
