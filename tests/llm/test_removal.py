import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from backissue.llm.removal import remove_documents, deduplicate_documents
from tests.llm.support import EDGE_CASE_TEXTS, documents, get_shuffle_write_bytes


@pytest.mark.parametrize("max_broadcast_rows", [0, 100])
@pytest.mark.parametrize("rejected", [[], [1, 1, 4, 99], [None, 0]])
def test_removes_only_rejected_ids(spark, rejected, max_broadcast_rows):
    ids = [0, 1, 1, 2, 2, 3, 4, None, None, 5]
    colliding_columns = dict.fromkeys(
        ["row", "listed_id", "_word", "_bits", "a.b"], F.lit("extra")
    )
    docs = documents(spark, EDGE_CASE_TEXTS, ids).withColumns(colliding_columns)

    result_df = remove_documents(
        docs, documents(spark, [None] * len(rejected), rejected), max_broadcast_rows
    )

    assert result_df.dtypes == docs.dtypes
    assert Counter(result_df.collect()) == Counter(
        r for r in docs.collect() if r.doc_id not in rejected
    )


def test_retained_texts_are_not_shuffled_above_broadcast_threshold(spark, tmp_path):
    rng = random.Random(1)
    n_texts = 400
    n_bytes = 10_000
    texts = [rng.randbytes(n_bytes).hex() for _ in range(n_texts)]
    documents(spark, texts).write.parquet(str(tmp_path / "docs"))
    docs = spark.read.parquet(str(tmp_path / "docs"))
    shuffle_bytes_before = get_shuffle_write_bytes(spark)

    rows = remove_documents(
        docs, docs.where("doc_id < 10"), max_broadcast_rows=0
    ).collect()

    assert len(rows) == n_texts - 10
    assert (
        get_shuffle_write_bytes(spark) - shuffle_bytes_before < 0.1 * n_texts * n_bytes
    )


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(1, "a"), (2, "a")],
        [(1, "a"), (1, "a"), (1, "b"), (2, "a"), *[(None, "c"), (3, None)] * 50],
    ],
)
def test_deduplicates_by_id_and_text(spark, rows):
    docs = documents(spark, [text for _, text in rows], [doc_id for doc_id, _ in rows])

    result_df = deduplicate_documents(docs)

    assert result_df.dtypes == docs.dtypes
    assert Counter(row[:2] for row in result_df.collect()) == Counter(set(rows))
