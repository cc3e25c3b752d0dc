"""Join the words of a corpus with a lookup table that is too large to broadcast.

One row per word would shuffle many times the size of the text, and frequent words would cause
severe skew. Instead, documents are grouped into dictionary-encoded *blocks* of a few megabytes,
each storing its distinct words once and its texts as codes. A block sends its distinct keys to the
*shards* that own them, one row per shard, and the lookup results are joined back to the block.
A hot key therefore costs only one entry per block.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backissue.llm.packing import lengths_to_offsets, pack, unpack

BLOCK_BYTES = 8 << 20
PACKET_SCHEMA = "shard long, block long, payload binary"

_BLOCK_SCHEMA = (
    "block long, doc_ids array<long>, lengths binary, codes binary, "
    "words binary, word_shards binary"
)
_SPLIT_BATCH_BYTES = 2 << 20
_FILE_BYTES_PER_SHARD = 10 << 20
_UNKNOWN_SIZE = 1 << 60

Splitter = Callable[[pa.StringArray], pa.ListArray]


@dataclass(frozen=True)
class Block:
    """One row of :func:`word_blocks`. Code 0 is the empty word and never occurs in a document."""

    row: pa.RecordBatch

    def doc_ids(self) -> pa.Array:
        return self.row["doc_ids"].flatten()

    def lengths(self) -> np.ndarray:
        """Return the number of words in each document."""
        return unpack(self.row["lengths"])[0]

    def codes(self) -> np.ndarray:
        """Return the concatenated documents as indices into :meth:`words`."""
        return unpack(self.row["codes"])[0]

    def words(self) -> pa.BinaryArray:
        return pc.split_pattern(self.row["words"], " ").flatten()

    def word_order(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the word indices in request order, and the corresponding shard IDs."""
        return sort_by_shard(unpack(self.row["word_shards"])[0])

    def answers(self, result_col: str) -> np.ndarray:
        """Return the results added by :func:`with_shard_lookup`, in request order."""
        return unpack(self.row[result_col].flatten())[0]

    def packets(
        self, shards: np.ndarray, build_payloads: Callable[[np.ndarray], pa.Array]
    ) -> pa.RecordBatch:
        """Build one packet row per shard.

        ``shards`` holds each key's shard ID, in sorted order. ``build_payloads`` receives the
        number of keys per shard and returns one payload for each shard.
        """
        starts = np.flatnonzero(np.diff(shards, prepend=-1))
        return pa.record_batch(
            {
                "shard": shards[starts].astype(np.int64),
                "block": pa.repeat(self.row["block"][0], len(starts)),
                "payload": build_payloads(np.diff(starts, append=len(shards))),
            }
        )

    def word_packets(self) -> pa.RecordBatch:
        order, shards = self.word_order()
        words = self.words().take(order)
        return self.packets(
            shards, lambda lengths: _compress_texts(_join_words(words, lengths))
        )


def estimate_shard_count(docs: DataFrame) -> int:
    """Estimate one shard per 10 MB of input files, with the shuffle partition count as minimum."""
    leaves = docs._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (
        leaves.apply(index).stats().sizeInBytes() for index in range(leaves.size())
    )
    n_bytes = sum(size for size in sizes if size < _UNKNOWN_SIZE)
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(n_partitions, n_bytes // _FILE_BYTES_PER_SHARD)


def lowered_words(texts: pa.StringArray) -> pa.ListArray:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    return pc.ascii_split_whitespace(pc.ascii_lower(texts))


def word_blocks(
    docs: DataFrame,
    split: Splitter,
    n_shards: int,
    block_bytes: int,
    function: Callable[[Block], pa.RecordBatch] = lambda block: block.row,
    schema: str = _BLOCK_SCHEMA,
) -> DataFrame:
    """Encode each partition as blocks of whole documents.

    ``split`` must return words without spaces. Each partition is sorted first so that recomputing
    it produces the same blocks. Passing ``function`` and ``schema`` is equivalent to chaining
    :func:`map_blocks`, but avoids the memory overhead of a second Python worker per task.
    """

    def encode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_index, block_docs in enumerate(
            _rebatch_by_bytes(batches, block_bytes)
        ):
            seed = TaskContext.get().partitionId() << 32 | block_index
            yield release_memory(
                function(Block(_encode_block(block_docs, split, n_shards, seed)))
            )

    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "nvl(text, '') AS text")
    return texts.sortWithinPartitions("doc_id", "text").mapInArrow(
        encode_partition, schema
    )


def map_blocks(
    blocks: DataFrame, function: Callable[[Block], pa.RecordBatch], schema: str
) -> DataFrame:
    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index in range(len(batch)):
                yield release_memory(function(Block(batch.slice(index, 1))))

    return blocks.mapInArrow(map_partition, schema)


def with_shard_lookup(
    blocks: DataFrame,
    result_col: str,
    requests: DataFrame,
    lookup_fn: Callable[..., pa.Array],
    lookup_df: DataFrame | None = None,
) -> DataFrame:
    """Run the blocks' lookup ``requests`` per shard and add the results as ``result_col``.

    ``lookup_fn`` receives all payloads for one shard, plus that shard's rows of ``lookup_df`` if
    given. It returns packed integers for each payload.
    """

    def lookup_shard(packets: pa.Table, *lookup_tables: pa.Table) -> pa.Table:
        if not len(packets):
            return packets
        return packets.set_column(
            2, "payload", release_memory(lookup_fn(packets["payload"], *lookup_tables))
        )

    by_shard = requests.groupBy("shard")
    if lookup_df is None:
        responses = by_shard.applyInArrow(
            lambda packets: lookup_shard(packets), PACKET_SCHEMA
        )
    else:
        cogrouped = by_shard.cogroup(lookup_df.groupBy("shard"))
        responses = cogrouped.applyInArrow(
            lambda packets, table: lookup_shard(packets, table), PACKET_SCHEMA
        )
    sorted_payloads = F.sort_array(F.collect_list(F.struct("shard", "payload")))[
        "payload"
    ]
    results = (
        responses.repartition("block")
        .groupBy("block")
        .agg(sorted_payloads.alias(result_col))
    )
    return blocks.join(results.hint("merge"), "block", "left")


def release_memory[Result](result: Result) -> Result:
    """Release unused Arrow memory, as several workers share an executor, and return ``result``."""
    pa.default_memory_pool().release_unused()
    return result


def restore_order(results: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Restore the original key order of ``results``, whose keys were permuted by ``order``."""
    if len(results) != len(order):
        raise RuntimeError(
            "The documents changed between two readings; save them first."
        )
    restored = np.empty_like(results)
    restored[order] = results
    return restored


def sort_by_shard(shards: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that stably sort keys by shard, and the sorted shard IDs."""
    order = np.argsort(
        shards.astype(np.min_scalar_type(shards.max(initial=0))), kind="stable"
    )
    return order, shards[order]


def split_words(
    payloads: pa.Array | pa.ChunkedArray,
) -> tuple[pa.BinaryArray, np.ndarray]:
    """Decode :meth:`Block.word_packets` payloads into a flat word array and per-payload counts."""
    texts = [
        pa.decompress(payload[4:], int.from_bytes(payload[:4]), "zstd", asbytes=True)
        for payload in payloads.to_pylist()
    ]
    word_lists = pc.split_pattern(pa.array(texts, pa.binary()), " ")
    return word_lists.flatten(), word_lists.value_lengths().to_numpy()


def hash_words(words: pa.BinaryArray) -> np.ndarray:
    hashes = map(xxhash.xxh3_64_intdigest, words.to_numpy(zero_copy_only=False))
    return np.fromiter(hashes, np.uint64, len(words))


def _join_words(words: pa.BinaryArray, lengths: np.ndarray) -> pa.BinaryArray:
    return pc.binary_join(
        pa.ListArray.from_arrays(lengths_to_offsets(lengths), words), b" "
    )


def _compress_texts(texts: pa.BinaryArray) -> pa.BinaryArray:
    """Compress each text into a Zstandard frame prefixed with its uncompressed size.

    The shuffle codec alone compresses word lists poorly.
    """
    frames = (
        len(text).to_bytes(4) + pa.compress(text, "zstd", asbytes=True)
        for text in texts.to_pylist()
    )
    return pa.array(frames, pa.binary(), size=len(texts))


def _rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.Table]:
    """Regroup rows into tables of about ``target_bytes``, regardless of input batch boundaries."""
    buffered, remaining_bytes = [], target_bytes
    for batch in batches:
        # Add a fixed per-row overhead so that blocks of empty texts are also bounded.
        sizes = pc.binary_length(batch["text"]).to_numpy() + 16
        while (n_rows := np.searchsorted(np.cumsum(sizes), remaining_bytes) + 1) <= len(
            batch
        ):
            yield pa.Table.from_batches([*buffered, batch.slice(0, n_rows)])
            buffered = []
            remaining_bytes = target_bytes
            batch = batch.slice(n_rows)
            sizes = sizes[n_rows:]
        buffered.append(batch)
        remaining_bytes -= sizes.sum()
    if remaining_bytes < target_bytes:
        yield pa.Table.from_batches(buffered)


def _encode_block(
    docs: pa.Table, split: Splitter, n_shards: int, seed: int
) -> pa.RecordBatch:
    chunks = [pa.array([""]).dictionary_encode()]
    sizes = []
    for batch in _rebatch_by_bytes(docs.to_batches(), _SPLIT_BATCH_BYTES):
        word_lists = split(batch["text"].combine_chunks())
        chunks.append(word_lists.flatten().dictionary_encode())
        sizes.append(word_lists.value_lengths().to_numpy())
    encoded = pa.chunked_array(chunks).unify_dictionaries().combine_chunks()
    codes = encoded.indices.to_numpy()[1:]
    offsets = lengths_to_offsets(np.concatenate(sizes))
    lengths = np.diff(offsets - np.searchsorted(np.flatnonzero(codes == 0), offsets))

    # Assign the smallest codes to the most frequent words so that they pack into one byte.
    counts = np.bincount(codes, minlength=len(encoded.dictionary))
    order = np.concatenate([[0], 1 + np.argsort(-counts[1:], kind="stable")])
    words = encoded.dictionary.take(order).cast(pa.binary())
    packed_codes = pack(restore_order(np.arange(len(order)), order)[codes[codes > 0]])
    joined_words = _join_words(words, np.array([len(words)]))

    block_hash = xxhash.xxh3_64(joined_words[0].as_buffer(), seed=seed)
    block_hash.update(packed_codes[0].as_buffer())
    return pa.record_batch(
        {
            "block": [block_hash.intdigest() >> 1],
            "doc_ids": pa.ListArray.from_arrays(
                [0, len(docs)], docs["doc_id"].combine_chunks()
            ),
            "lengths": pack(lengths),
            "codes": packed_codes,
            "words": joined_words,
            "word_shards": pack(hash_words(words) % n_shards),
        }
    )
