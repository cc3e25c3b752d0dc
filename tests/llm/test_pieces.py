import random

import pytest
from sentencepiece import SentencePieceProcessor

from backissue.llm import pieces
from backissue.llm.queries import piece_model
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text


def test_encode_and_decode_match_sentencepiece(spark):
    rng = random.Random(1)
    fragments = [*"  ▁\n\r\té😀漢", " " * 17, "the", "ing", "<s>", "12", ");"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(1500)]
    texts += [*EDGE_CASE_TEXTS, generate_text(40_000, 1)]

    encoded_df = pieces.encode(
        documents(spark, texts), piece_model(), block_bytes=20_000
    )
    rows = sorted(
        encoded_df.withColumn("text", pieces.decode("ids", piece_model())).collect()
    )

    processor = SentencePieceProcessor(
        model_file=str(piece_model()), add_bos=True, add_eos=True
    )
    expected = processor.encode([text or "" for text in texts])
    assert [row.ids for row in rows] == expected
    assert [row.text for row in rows] == processor.decode(expected)


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    docs = documents(spark, ["a", "a", ""], ids=[1, 1, None])
    encoded_df = pieces.encode(
        docs, piece_model(), add_bos=False, add_eos=False, block_bytes=1
    )
    decoded_df = encoded_df.select(pieces.decode("ids", piece_model()), "doc_id")
    assert sorted(map(tuple, decoded_df.collect())) == [("", None), ("a", 1), ("a", 1)]
    assert pieces.encode(documents(spark, []), piece_model()).collect() == []


def test_rejects_model_with_pieces_crossing_word_boundaries(spark, tmp_path):
    # Deliberately corrupt the model by moving a word boundary marker to the middle of a piece.
    model_bytes = (
        piece_model()
        .read_bytes()
        .replace("▁government".encode(), "govern▁ment".encode(), 1)
    )
    (tmp_path / "crossing.model").write_bytes(model_bytes)
    with pytest.raises(ValueError, match="crosses"):
        pieces.encode(documents(spark, ["a"]), tmp_path / "crossing.model")
