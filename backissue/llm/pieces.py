"""SentencePiece encoding via a lookup of the corpus's distinct words, and decoding.

No piece spans a word and the whitespace marker that follows it, so a text's token ids are the
concatenated ids of its marker-prefixed words. Each distinct word is encoded once, on the shard
that owns it, and its ids are joined back to every occurrence.
"""

import itertools
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from backissue.llm import blocks
from backissue.llm.blocks import Block, split_words, restore_order
from backissue.llm.packing import lengths_to_offsets, pack, expand_ranges

_WORD_BOUNDARY_MARKER = "▁"

# Appending these bytes to a serialized model overrides its normalizer: no character map, no dummy
# prefix and no trimming. The words come from text that has already been normalized.
_NO_NORMALIZATION = bytes.fromhex("1a06 1200 1800 2000")

_WORD_BATCH_SIZE = 10_000


def encode(
    docs_df: DataFrame,
    model_path: str | Path,
    add_bos: bool = True,
    add_eos: bool = True,
    block_bytes: int = blocks.BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id`` and the SentencePiece token ``ids`` of the full text for each input row.

    Null text is treated as empty and gets only the BOS and EOS ids. The documents are read twice,
    which is cheaper than materializing them. Models with a piece that crosses a whitespace marker
    are rejected.
    """
    model_proto = Path(model_path).read_bytes()
    processor = SentencePieceProcessor(model_proto=model_proto)
    pieces = map(processor.id_to_piece, range(processor.vocab_size()))
    if invalid_piece := next(
        (
            piece
            for piece in pieces
            if _WORD_BOUNDARY_MARKER in piece.lstrip(_WORD_BOUNDARY_MARKER)
        ),
        None,
    ):
        raise ValueError(f"The piece {invalid_piece!r} crosses a white-space marker.")
    bos_ids = [processor.bos_id()] * add_bos
    eos_ids = [processor.eos_id()] * add_eos
    if -1 in bos_ids + eos_ids:
        raise ValueError("The model has no begin or end id.")

    word_encoder = SentencePieceProcessor(model_proto=model_proto + _NO_NORMALIZATION)

    def split_texts(texts: pa.StringArray) -> pa.ListArray:
        return _pretokenize(texts, processor)

    build_blocks = partial(
        blocks.word_blocks,
        docs_df,
        split_texts,
        blocks.estimate_shard_count(docs_df),
        block_bytes,
    )
    blocks_df = build_blocks()
    requests_df = build_blocks(Block.word_packets, blocks.PACKET_SCHEMA)
    joined_df = blocks.with_shard_lookup(
        blocks_df.drop("words"),
        "pieces",
        requests_df,
        lambda payloads: _encode_words(payloads, word_encoder),
    )
    return blocks.map_blocks(
        joined_df,
        lambda block: _assemble_token_ids(block, bos_ids, eos_ids),
        "doc_id long, ids array<int>",
    )


def decode(ids: Column | str, model_path: str | Path) -> Column:
    """Decode an array of SentencePiece token ids to text. Null input returns null."""
    processor = SentencePieceProcessor(model_file=str(model_path))

    @F.arrow_udf("string")
    def decode_ids(rows: pa.Array) -> pa.Array:
        texts = (
            (
                processor.decode(row.values.to_numpy().tolist()) or ""
                if row.is_valid
                else None
            )
            for row in rows
        )
        return blocks.release_memory(pa.array(texts, pa.string(), size=len(rows)))

    return decode_ids(ids)


def _pretokenize(
    texts: pa.StringArray, processor: SentencePieceProcessor
) -> pa.ListArray:
    """Normalize each text and split it before every run of whitespace markers."""
    normalized = (processor.normalize(text.as_py()) for text in texts)
    spaced = (
        text.replace(_WORD_BOUNDARY_MARKER, f" {_WORD_BOUNDARY_MARKER}")
        for text in normalized
    )
    delimited = (
        text.replace(f"{_WORD_BOUNDARY_MARKER} ", _WORD_BOUNDARY_MARKER)
        for text in spaced
    )
    return pc.split_pattern(pa.array(delimited, pa.string(), size=len(texts)), " ")


def _encode_words(
    payloads: pa.ChunkedArray, processor: SentencePieceProcessor
) -> pa.BinaryArray:
    """Encode each requested word as a zero-terminated run of token ids, each incremented by one."""
    words, n_words = split_words(payloads)
    requested = words.cast(pa.string()).dictionary_encode()
    id_runs = (
        [*ids, -1]
        for start in range(0, len(requested.dictionary), _WORD_BATCH_SIZE)
        for ids in processor.encode(
            requested.dictionary.slice(start, _WORD_BATCH_SIZE).to_pylist(),
            num_threads=1,
        )
    )
    flat_ids = np.fromiter(itertools.chain.from_iterable(id_runs), np.int64) + 1
    starts, sizes = _find_zero_terminated_runs(flat_ids)[requested.indices.to_numpy()].T
    lengths = np.diff(lengths_to_offsets(sizes + 1)[lengths_to_offsets(n_words)])
    return pack(flat_ids[expand_ranges(starts, sizes + 1)], lengths)


def _assemble_token_ids(
    block: Block, bos_ids: list[int], eos_ids: list[int]
) -> pa.RecordBatch:
    flat_ids = block.answers("pieces")
    runs = restore_order(_find_zero_terminated_runs(flat_ids), block.word_order()[0])
    flat_ids = (flat_ids - 1).astype(np.int32)
    prefix = np.array(bos_ids, np.int32)
    suffix = np.array(eos_ids, np.int32)
    doc_codes = np.split(block.codes(), lengths_to_offsets(block.lengths())[1:-1])
    ids = [
        np.concatenate([prefix, flat_ids[expand_ranges(*runs[codes].T)], suffix])
        for codes in doc_codes
    ]
    return pa.record_batch(
        {"doc_id": block.doc_ids(), "ids": pa.array(ids, pa.list_(pa.int32()))}
    )


def _find_zero_terminated_runs(values: np.ndarray) -> np.ndarray:
    """Return the start and length of each zero-terminated run, excluding the terminator."""
    ends = np.flatnonzero(values == 0)
    sizes = np.diff(ends, prepend=-1) - 1
    return np.column_stack([ends - sizes, sizes])
