import random
import re

import pyarrow as pa
import pytest

from backissue.llm.winnowing import find_contamination
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    ascii_lower,
    get_executed_plan,
    generate_text,
    table,
    words,
)


def benchmark(spark, items):
    ids, texts = zip(*items) if items else ([], [])
    return table(
        spark, item_id=pa.array(ids, pa.int64()), text=pa.array(texts, pa.string())
    )


def brute_force(text, items):
    def tokenize(raw_text):
        return tuple(re.findall(r"[0-9a-z\x80-\U0010ffff]+", ascii_lower(raw_text)))

    tokens = tokenize(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = tokenize(item)
        n = min(len(item), 13)
        ngrams = {item[start : start + n] for start in range(len(item) - n + 1) if n}
        for start in range(len(tokens) - n + 1):
            if tokens[start : start + n] in ngrams:
                matched_positions.update(range(start, start + n))
                matched_ids.add(item_id)
    return (
        len(tokens),
        len(matched_positions),
        sorted(matched_ids - {None}),
        bool(matched_positions) and 20 * len(matched_positions) >= len(tokens),
    )


@pytest.mark.parametrize(
    "max_broadcast_bytes", [1 << 20, 0], ids=["broadcast", "shuffled"]
)
def test_finds_all_shared_ngrams(spark, no_broadcasts, max_broadcast_bytes):
    rng = random.Random(3)
    items = [
        (n, generate_text(n, seed=n, vocabulary=300))
        for n in (1, 2, 4, 5, 6, 12, 13, 14, 40, 90)
    ]
    items += [
        (100, "same " * 20),
        (101, generate_text(60, 1, vocabulary=2)),
        (102, None),
        (103, "?!"),
    ]
    items += [(104, items[8][1]), items[9], (None, "É é ſ")]
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(80, seed, vocabulary=2) for seed in range(30)),
    ]
    for seed in range(150):
        item_words = rng.choice(items[:12])[1].split()
        start = rng.choice([0, rng.randrange(len(item_words))])
        excerpt = item_words[start : start + rng.choice([11, 12, 13, 14, 30])]
        doc_words = [
            *words(rng.choice([0, 3, 300]), seed),
            *excerpt,
            *words(rng.choice([0, 9]), -seed),
        ]
        texts.append(rng.choice([" ", ", ", "_\n"]).join(doc_words).upper())
    texts += [f"{generate_text(n, 5)} {items[6][1]}" for n in (247, 248, 30_000)]

    docs_df = documents(
        spark, texts + texts[-5:], ids=[*range(len(texts)), *range(len(texts))[-5:]]
    )
    benchmark_df = benchmark(spark, items)
    result_df = find_contamination(
        docs_df, benchmark_df, max_broadcast_bytes=max_broadcast_bytes
    )
    rows = sorted(
        result_df.select(
            "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
        ).collect()
    )
    assert [tuple(row[1:]) for row in rows] == [
        brute_force(text, items) for text in texts
    ]


def test_spans_use_word_offsets_and_plan_has_no_python_udfs(spark):
    docs_df = documents(spark, ["So: to be, or not. To be!"]).checkpoint()
    result_df = find_contamination(docs_df, benchmark(spark, [(1, "to be")]))
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(result_df))
    assert get_executed_plan(result_df).count("Exchange hashpartitioning(doc_id") == 1
    assert [tuple(span) for span in result_df.first().spans] == [(1, 2), (5, 2)]


def test_empty_tables(spark):
    assert (
        find_contamination(documents(spark, []), benchmark(spark, [(1, "a")])).collect()
        == []
    )
    row = find_contamination(
        documents(spark, ["a b"], ids=[None]), benchmark(spark, [])
    ).first()
    assert (row.doc_id, row.n_words, row.n_hit, row.contaminated) == (None, 2, 0, False)
