"""Build each document's set of word shingles, keeping those that may occur in other documents.

Shingles are 64-bit hashes. Their document frequencies are counted over the whole corpus using
truncated keys. Collisions can only overestimate a frequency, and do so consistently across
documents, which adds a few false candidates but never misses a similar pair.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from backissue.llm import blocks
from backissue.llm.blocks import Block, hash_words
from backissue.llm.packing import (
    dense_ranks,
    lengths_to_offsets,
    pack,
    pack_sorted,
    expand_ranges,
    unpack_sorted,
)
from backissue.llm.scratch import materialize, stored

_CANDIDATE_TYPE = pa.struct(
    {
        "digest": pa.binary(),
        "shared": pa.binary(),
        "prefix": pa.list_(pa.int64()),
        "centrality": pa.float64(),
    }
)
_SHINGLE_SET_SCHEMA = "doc_id long, size long, digest binary, shared binary, prefix array<long>, centrality double"
_KEYS_PER_SHARD = 1 << 26
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def build_shingle_sets(
    docs: DataFrame, n_words: int, threshold_pct: int, block_bytes: int
) -> DataFrame:
    """Return each set's ``doc_id`` and ``size``. Other columns are null if the set cannot match.

    ``digest`` is equal for identical sets. ``shared`` holds the shingles that also occur in other
    documents, and ``centrality`` increases with their frequencies. ``prefix`` holds enough of the
    rarest ones that two sets with a similarity of ``threshold_pct`` must have one in common.
    """
    n_shards = blocks.estimate_shard_count(docs)

    def build_frequency_requests(block: Block) -> pa.RecordBatch:
        hashes, _, members = _extract_block_shingles(block, n_words)
        keys = (hashes // (2**64 // (n_shards * _KEYS_PER_SHARD) + 1)).view(np.int64)
        key_counts = np.column_stack([keys % _KEYS_PER_SHARD, np.bincount(members)])
        return block.packets(
            keys // _KEYS_PER_SHARD, lambda lengths: pack_sorted(key_counts, lengths)
        )

    def build_block_sets(block: Block) -> pa.RecordBatch:
        hashes, sizes, members = _extract_block_shingles(block, n_words)
        frequencies = block.answers("frequencies")[members]
        offsets = lengths_to_offsets(sizes)
        n_shared = np.diff(lengths_to_offsets(frequencies > 1)[offsets])
        candidates = [None] * len(sizes)
        for index in np.flatnonzero(
            (sizes > 0) & (100 * n_shared >= threshold_pct * sizes)
        ):
            doc_slice = slice(offsets[index], offsets[index + 1])
            candidates[index] = _build_candidate(
                hashes[members[doc_slice]], frequencies[doc_slice], threshold_pct
            )
        fields = pa.array(candidates, _CANDIDATE_TYPE).flatten()
        names = ["doc_id", "size", *_CANDIDATE_TYPE.names]
        return pa.record_batch([block.doc_ids(), sizes, *fields], names)

    with stored(
        blocks.word_blocks(docs, blocks.lowered_words, n_shards, block_bytes)
    ) as materialized:
        encoded_df = materialized.rows.drop("word_shards")
        requests_df = blocks.map_blocks(
            encoded_df, build_frequency_requests, blocks.PACKET_SCHEMA
        )
        frequencies_df = blocks.with_shard_lookup(
            encoded_df, "frequencies", requests_df, _sum_frequencies
        )
        return materialize(
            blocks.map_blocks(frequencies_df, build_block_sets, _SHINGLE_SET_SCHEMA)
        ).rows


def _extract_block_shingles(
    block: Block, n_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct shingles, each set's size, and the sets as shingle indexes."""
    lengths = block.lengths()
    # Pad texts shorter than n_words with the empty word so that they yield a single shingle.
    padded_lengths = np.where(lengths > 0, np.maximum(lengths, n_words), 0)
    starts = lengths_to_offsets(padded_lengths)[:-1]
    word_hashes = np.zeros(padded_lengths.sum() + n_words, np.uint64)
    word_hashes[expand_ranges(starts, lengths)] = hash_words(block.words())[
        block.codes()
    ]

    shingles = np.zeros(padded_lengths.sum(), np.uint64)
    for offset in range(n_words):
        shingles += word_hashes[offset:][: len(shingles)]
        shingles *= _HASH_MULTIPLIER
        shingles ^= shingles >> 32
    n_shingles = np.maximum(padded_lengths - n_words + 1, 0)
    hashes, members = np.unique(
        shingles[expand_ranges(starts, n_shingles)], return_inverse=True
    )

    members |= np.repeat(np.arange(len(lengths)) << 32, n_shingles)
    members.sort()
    members = members[np.diff(members, prepend=-1) > 0]
    return (
        hashes,
        np.bincount(members >> 32, minlength=len(lengths)),
        members & 0xFFFFFFFF,
    )


def _sum_frequencies(payloads: pa.ChunkedArray) -> pa.BinaryArray:
    key_counts, lengths = unpack_sorted(payloads, 2)
    ranks = dense_ranks(key_counts[:, 0])
    return pack(np.bincount(ranks, key_counts[:, 1])[ranks], lengths)


def _build_candidate(
    hashes: np.ndarray, frequencies: np.ndarray, threshold_pct: int
) -> tuple:
    is_shared = frequencies > 1
    shared = hashes[is_shared].view(np.int64)
    frequencies = frequencies[is_shared]
    min_overlap = -(-threshold_pct * len(hashes) // 100)
    prefix_indices = np.argsort(frequencies, kind="stable")[
        : len(shared) - min_overlap + 1
    ]
    centrality = np.log(frequencies).sum() / len(hashes)
    return (
        xxhash.xxh3_128_digest(hashes),
        shared.tobytes(),
        shared[prefix_indices],
        centrality,
    )
