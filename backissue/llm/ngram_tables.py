"""Build sharded n-gram count tables and join them to blocks of text.

The unigram table has one row per ``word``, with its id ``w1`` and ``count``. The order-k table has
the ids ``w1`` to ``wk``, their ``count``, and the ``suffix_count`` of the last k - 1 words. Tables
are sharded by the hash of the whole n-gram, so frequent words and contexts do not cause skew.

Every text is padded with the empty word as both its start and end token. Only the end token is
counted, so the count of the empty word also equals the number of start tokens.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from backissue.llm.blocks import (
    PACKET_SCHEMA,
    Block,
    sort_by_shard,
    map_blocks,
    split_words,
    restore_order,
    with_shard_lookup,
)
from backissue.llm.packing import (
    dense_ranks,
    lengths_to_offsets,
    pack,
    pack_sorted,
    expand_ranges,
    unpack,
    unpack_sorted,
)

# Value columns a lookup returns, if present in the table. Doubles are bit-cast to int64 for packing.
_VALUE_DTYPES = {"count": np.int64, "total": np.int64, "backoff": np.float64}
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Lookups:
    """The value columns joined to the blocks for each n-gram order, starting at 1."""

    n_shards: int
    values: tuple[tuple[str, ...], ...] = ()


class Tokens:
    """A block's texts as one flat token sequence, including start and end tokens."""

    def __init__(self, block: Block, lookups: Lookups):
        self._block, self._lookups = block, lookups
        n_words = block.lengths()
        self.offsets = lengths_to_offsets(n_words + 2)
        self._codes = np.zeros(self.offsets[-1], np.int32)
        self._codes[expand_ranges(self.offsets[:-1] + 1, n_words)] = block.codes()
        self._words = self._answers(1, block.word_order()[0])

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum per-token values for each text, excluding the start token."""
        token_values = values.astype(np.result_type(values, np.int64))
        token_values[self.offsets[:-1]] = 0
        return np.add.reduceat(token_values, self.offsets[:-1])

    def entries(self, order: int) -> dict[str, np.ndarray]:
        """Return the table values for the n-gram ending at each token, or zeros if it is missing."""
        if order == 1:
            return {
                name: self._words[name][self._codes]
                for name in self._words.keys() & _VALUE_DTYPES
            }
        ends, ngrams, inverse = self.ngrams(order)
        entries = {}
        for name, values in self._answers(order, self._routed(ngrams)[0]).items():
            entries[name] = np.zeros(len(self._codes), values.dtype)
            entries[name][ends] = values[inverse]
        return entries

    def ngrams(self, order: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return n-gram end positions, distinct n-grams as rows of word ids, and inverse indices."""
        starts = expand_ranges(
            self.offsets[:-1], np.maximum(np.diff(self.offsets) - order + 1, 0)
        )
        word_ids, ranks = np.unique(self._words["w1"], return_inverse=True)
        token_ranks = ranks[self._codes]
        rows, inverse = _unique_rows([token_ranks[starts + i] for i in range(order)])
        return starts + order - 1, word_ids[rows], inverse

    def packets(self, ngrams: np.ndarray, *values: np.ndarray) -> pa.RecordBatch:
        sort_indices, shards = self._routed(ngrams)
        rows = np.column_stack([ngrams, *values]).take(sort_indices, axis=0)
        return self._block.packets(shards, lambda lengths: pack_sorted(rows, lengths))

    def _routed(self, ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hashes = np.zeros(len(ngrams), np.uint64)
        for ids in ngrams.view(np.uint64).T:
            hashes = (hashes ^ hashes >> 32 ^ ids) * _HASH_MULTIPLIER
        return sort_by_shard((hashes >> 32) * self._lookups.n_shards >> 32)

    def _answers(self, order: int, sort_indices: np.ndarray) -> dict[str, np.ndarray]:
        value_cols = self._lookups.values[order - 1]
        columns = self._block.answers(f"order_{order}").reshape(-1, len(value_cols)).T
        return {
            name: restore_order(column, sort_indices).view(
                _VALUE_DTYPES.get(name, np.int64)
            )
            for name, column in zip(value_cols, columns)
        }


def id_columns(order: int) -> list[str]:
    return [f"w{position}" for position in range(1, order + 1)]


def count_words(blocks_df: DataFrame, n_shards: int) -> DataFrame:
    """Build the unigram table. Frequent words get small ids; 0 is reserved for unknown words."""

    def count_block(block: Block) -> pa.RecordBatch:
        sort_indices, shards = block.word_order()
        counts = np.bincount(block.codes(), minlength=len(sort_indices))
        counts[0] = len(block.doc_ids())
        count_packets = block.packets(
            shards, lambda lengths: pack(counts[sort_indices], lengths)
        )
        return block.word_packets().append_column("counts", count_packets["payload"])

    def merge_counts(packets: pa.Table) -> pa.Table:
        counts = {
            "word": split_words(packets["payload"])[0],
            "n": unpack(packets["counts"])[0],
        }
        words = (
            pa.table(counts)
            .group_by("word", use_threads=False)
            .aggregate([("n", "sum")])
        )
        words = words.sort_by([("n_sum", "descending"), ("word", "ascending")])
        shard = packets["shard"][0]
        return pa.table(
            {
                "shard": pa.repeat(shard, len(words)),
                "word": words["word"].cast(pa.string()),
                "w1": np.arange(len(words)) * n_shards + shard.as_py() + 1,
                "count": words["n_sum"],
            }
        )

    by_shard = map_blocks(
        blocks_df, count_block, f"{PACKET_SCHEMA}, counts binary"
    ).groupBy("shard")
    return by_shard.applyInArrow(
        merge_counts, "shard long, word string, w1 long, count long"
    )


def count_ngrams(
    blocks_df: DataFrame, lower_tables: Sequence[DataFrame], n_shards: int
) -> DataFrame:
    """Build the count table for the next n-gram order after those in ``lower_tables``."""
    order = len(lower_tables) + 1
    output_cols = ["shard", *id_columns(order), "count", "suffix_count"]
    joined_df, lookups = join_ngram_tables(blocks_df, lower_tables, n_shards)

    def count_block(block: Block) -> pa.RecordBatch:
        tokens = Tokens(block, lookups)
        ends, ngrams, inverse = tokens.ngrams(order)
        suffix_counts = _pick_value_per_group(
            tokens.entries(order - 1)["count"][ends], inverse
        )
        return tokens.packets(ngrams, np.bincount(inverse), suffix_counts)

    def merge_counts(packets: pa.Table) -> pa.Table:
        *ids, counts, suffix_counts = unpack_sorted(packets["payload"], order + 2)[0].T
        ngrams, inverse = _unique_rows(ids)
        shard = pa.repeat(packets["shard"][0], len(ngrams))
        totals = np.bincount(inverse, counts).astype(np.int64)
        return pa.table(
            [shard, *ngrams.T, totals, _pick_value_per_group(suffix_counts, inverse)],
            output_cols,
        )

    by_shard = map_blocks(joined_df, count_block, PACKET_SCHEMA).groupBy("shard")
    return by_shard.applyInArrow(
        merge_counts, ", ".join(f"{name} long" for name in output_cols)
    )


def join_ngram_tables(
    blocks_df: DataFrame, tables: Sequence[DataFrame], n_shards: int
) -> tuple[DataFrame, Lookups]:
    """Join the n-gram tables to the blocks, starting at order 1, for use by :class:`Tokens`."""
    lookups = Lookups(n_shards)
    for table_df in tables:
        value_cols = tuple(name for name in _VALUE_DTYPES if name in table_df.columns)
        if lookups.values:
            blocks_df = _with_ngrams(blocks_df, table_df, value_cols, lookups)
        else:
            value_cols = ("w1", *value_cols)
            blocks_df = _with_words(blocks_df, table_df, value_cols)
        lookups = Lookups(n_shards, (*lookups.values, value_cols))
    return blocks_df, lookups


def _with_words(
    blocks_df: DataFrame, table_df: DataFrame, value_cols: Sequence[str]
) -> DataFrame:
    def lookup_words(
        payloads: pa.ChunkedArray, shard_table: pa.Table
    ) -> pa.BinaryArray:
        words, lengths = split_words(payloads)
        indices = pc.index_in(words, shard_table["word"].cast(pa.binary())).fill_null(
            len(shard_table)
        )
        values = np.vstack(
            [
                _to_int_matrix(shard_table, value_cols),
                np.zeros(len(value_cols), np.int64),
            ]
        )
        return pack(values[indices.to_numpy()], lengths * len(value_cols))

    words_df = blocks_df.select("block", "words", "word_shards")
    requests_df = map_blocks(words_df, Block.word_packets, PACKET_SCHEMA)
    entries_df = table_df.select("shard", "word", *value_cols)
    return with_shard_lookup(
        blocks_df.drop("words"), "order_1", requests_df, lookup_words, entries_df
    )


def _with_ngrams(
    blocks_df: DataFrame,
    table_df: DataFrame,
    value_cols: Sequence[str],
    lookups: Lookups,
) -> DataFrame:
    order = len(lookups.values) + 1
    columns = [*id_columns(order), *value_cols]

    def build_requests(block: Block) -> pa.RecordBatch:
        tokens = Tokens(block, lookups)
        return tokens.packets(tokens.ngrams(order)[1])

    def pack_entries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shards = pc.run_end_encode(batch["shard"])
            lengths = np.diff(shards.run_ends, prepend=0)
            payloads = pack_sorted(_to_int_matrix(batch, columns), lengths)
            yield pa.record_batch({"shard": shards.values, "payload": payloads})

    def lookup_ngrams(
        payloads: pa.ChunkedArray, shard_table: pa.Table
    ) -> pa.BinaryArray:
        entries = unpack_sorted(shard_table["payload"], len(columns))[0]
        requested, lengths = unpack_sorted(payloads, order)
        keys = _encode_row_keys(
            np.concatenate([entries[:, i], requested[:, i]]) for i in range(order)
        )
        values = _lookup_values(
            keys[: len(entries)], entries[:, order:], keys[len(entries) :]
        )
        return pack(values, lengths * len(value_cols))

    entries_df = table_df.select("shard", *columns).mapInArrow(
        pack_entries, "shard long, payload binary"
    )
    return with_shard_lookup(
        blocks_df,
        f"order_{order}",
        map_blocks(blocks_df, build_requests, PACKET_SCHEMA),
        lookup_ngrams,
        entries_df,
    )


def _to_int_matrix(
    table: pa.Table | pa.RecordBatch, columns: Sequence[str]
) -> np.ndarray:
    return np.column_stack([table[name].to_numpy().view(np.int64) for name in columns])


def _encode_row_keys(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Encode each row as a single integer key that preserves row ordering and equality."""
    keys = np.zeros(1, np.int64)
    for column in columns:
        base = int(column.max(initial=0)) + 1
        if (int(keys.max(initial=0)) + 1) * base >= 2**63:
            keys = dense_ranks(keys)
        keys = keys * base + column
    return keys


def _unique_rows(columns: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct rows and each input row's index into them."""
    inverse = dense_ranks(_encode_row_keys(columns))
    unique_indices = _pick_value_per_group(np.arange(len(inverse)), inverse)
    return np.column_stack([column[unique_indices] for column in columns]), inverse


def _pick_value_per_group(values: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    group_values = np.empty(group_ids.max(initial=-1) + 1, values.dtype)
    group_values[group_ids] = values
    return group_values


def _lookup_values(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray
) -> np.ndarray:
    """Return the row of ``values`` for each query key, or zeros if the key is missing."""
    if not len(keys):
        return np.zeros((len(query_keys), values.shape[1]), np.int64)
    sort_indices = np.argsort(keys, kind="stable")
    indices = sort_indices.take(
        np.searchsorted(keys[sort_indices], query_keys), mode="clip"
    )
    return values[indices] * (keys[indices] == query_keys)[:, None]
