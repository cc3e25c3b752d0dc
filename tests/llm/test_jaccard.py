import itertools
import random

import numpy as np
import pytest

from backissue.llm import jaccard
from backissue.llm.jaccard import cluster_near_duplicates
from backissue.llm.signature_tree import Nodes
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    split_on_whitespace,
    words,
)


def brute_force(texts, n, min_percent):
    shingle_sets = []
    for text in texts:
        tokens = split_on_whitespace(text)
        shingle_sets.append(
            {
                tuple(tokens[i : i + n])
                for i in range(max(len(tokens) - n, 0) + 1)
                if tokens
            }
        )
    labels = list(range(len(texts)))
    for i, j in itertools.combinations(range(len(texts)), 2):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        if overlap and 100 * overlap >= min_percent * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        ):
            min_label, max_label = sorted([labels[i], labels[j]])
            labels = [min_label if label == max_label else label for label in labels]
    return [
        (doc_id, len(shingles), label)
        for doc_id, (shingles, label) in enumerate(zip(shingle_sets, labels))
    ]


def edited(tokens, n_edits, rng):
    edited_tokens = list(tokens)
    for _ in range(n_edits):
        edited_tokens[rng.randrange(len(edited_tokens))] = f"edit{rng.randrange(3)}"
    return edited_tokens


@pytest.mark.parametrize(
    ("n", "percent", "sets_per_branch"), [(3, 90, 8), (5, 80, 512), (1, 50, 3)]
)
def test_components_match_brute_force(
    spark, no_broadcasts, n, percent, sets_per_branch
):
    rng = random.Random(n)
    cluster_base = words(100, 1)
    edit_chain = [words(150, 2)]
    window_source = words(400, 3)
    for _ in range(25):
        edit_chain.append(edited(edit_chain[-1], 2, rng))
    token_lists = [
        edited(cluster_base, rng.randrange(5), rng) for _ in range(120)
    ] + edit_chain
    token_lists += [
        window_source[start:][: rng.randrange(90, 110)]
        for start in rng.sample(range(300), 50)
    ]
    token_lists += [
        edited(words(6000, 4), n_edits, rng) for n_edits in (0, 90, 100, 400)
    ]
    token_lists += [
        words(rng.randrange(1, 14), seed, vocabulary=2) for seed in range(60)
    ]
    # Boundary cases: exactly at the similarity threshold, and one shingle below it.
    for name, size in (("tie", percent), ("short", percent - 1)):
        token_lists += [
            [f"{name}{i}" for i in range(length + n - 1)] for length in (100, size)
        ]
    texts = [" ".join(tokens) for tokens in token_lists] + 2 * EDGE_CASE_TEXTS
    texts += [
        f"{generate_text(40, 9)} {generate_text(rng.randrange(30), seed)}"
        for seed in range(10, 40)
    ]
    rng.shuffle(texts)

    result_df = cluster_near_duplicates(
        documents(spark, texts), n, percent, sets_per_branch, block_bytes=40_000
    )
    assert sorted(map(tuple, result_df.collect())) == brute_force(texts, n, percent)


@pytest.mark.parametrize(("n_own_words", "n_groups"), [(2, 1), (8, 300)])
def test_many_similar_documents_need_no_branch_pairs(
    spark, monkeypatch, n_own_words, n_groups
):
    original_links_between = jaccard._links_between
    pair_counts = []

    def spy_links_between(pairs, percent):
        pair_counts.append(pairs.count())
        return original_links_between(pairs, percent)

    monkeypatch.setattr(jaccard, "_links_between", spy_links_between)
    texts = [
        f"{generate_text(100, 1)} {generate_text(n_own_words, seed, 10**9)}"
        for seed in range(2, 302)
    ]

    rows = cluster_near_duplicates(
        documents(spark, 2 * texts), 3, 90, sets_per_branch=16
    ).collect()

    assert len({row.component_id for row in rows}) == n_groups and pair_counts == [0]


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    docs = documents(spark, ["a b", "a b", "A  B", "a b"], ids=[5, 5, -2, None])
    rows = cluster_near_duplicates(docs).collect()
    assert sorted(map(tuple, rows)) == [(-2, 1, -2), (5, 1, -2), (5, 1, -2)]
    assert cluster_near_duplicates(documents(spark, [])).collect() == []


def test_nodes_prune_disjoint_sets_and_mismatched_sizes():
    rng = np.random.default_rng(1)
    first, second = rng.integers(2**62, size=(2, 400))
    shingle_sets = [
        first,
        first[5:],
        second,
        second[5:],
        first[:200],
        first[:205],
        first[9:],
        first[:-9],
    ]
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    parents = Nodes.of_sets(shingle_sets, sizes, 0 * sizes, 90).merged(
        np.arange(0, 8, 2)
    )
    assert parents.may_link(np.zeros(3, int), np.arange(1, 4), 90).tolist() == [
        False,
        False,
        True,
    ]
