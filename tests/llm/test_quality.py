"""Tests for the quality classifier. All high- and low-quality texts are synthetic."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from backissue.llm import crf
from backissue.llm.quality import fit_quality_model
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    get_executed_plan,
    generate_text,
    table,
    words,
)


def good_line(seed, n_words=30):
    return f"The {generate_text(n_words // 2, seed)}, and {generate_text(n_words // 2, -seed)}."


def bad_line(seed, n_words=30):
    tokens = words(n_words, seed)
    return [
        " | ".join(tokens),
        "!! ".join(tokens).upper(),
        " ".join(tokens[:1] * n_words),
    ][seed % 3]


def labels(spark, rows):
    ids, quality = zip(*rows) if rows else ([], [])
    return table(
        spark, doc_id=pa.array(ids, pa.int64()), quality=pa.array(quality, pa.int32())
    )


def test_forward_backward_matches_enumeration():
    rng = np.random.default_rng(0)
    lengths = np.array([3, 0, 1, 6, 2])
    emissions = 3 * rng.normal(size=lengths.sum())
    transitions = rng.normal(size=(2, 2))
    marginals = []
    pair_counts = np.zeros((2, 2))
    log_partition = 0
    for chain_emissions in np.split(emissions, np.cumsum(lengths)[:-1]):
        paths = np.array(
            list(itertools.product([0, 1], repeat=len(chain_emissions))), int
        )
        weights = np.exp(
            paths @ chain_emissions
            + transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        )
        marginals += list(weights @ paths / weights.sum())
        np.add.at(
            pair_counts, (paths[:, :-1], paths[:, 1:]), weights[:, None] / weights.sum()
        )
        log_partition += np.log(weights.sum())

    posterior = crf.Chains(lengths).posterior(emissions, transitions)
    assert posterior.marginals == pytest.approx(marginals)
    assert posterior.pair_counts == pytest.approx(pair_counts)
    assert posterior.log_partition == pytest.approx(log_partition)


@pytest.fixture(scope="module")
def trained(spark):
    rng, texts = random.Random(1), []
    for doc_id in range(400):
        make_line = good_line if doc_id % 4 else bad_line
        lines = [
            make_line(rng.randrange(10**6), rng.randrange(20, 60))
            for _ in range(2 + doc_id % 5)
        ]
        texts.append("\n".join([*lines, good_line(doc_id, 10)]))
    train_labels = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(300)]
    docs = documents(spark, texts)
    edge_case_labels = [(0, 0), (1, None), (None, 1), (9999, 1)]
    return docs, fit_quality_model(
        docs, labels(spark, train_labels + edge_case_labels), max_documents=250
    )


def test_classifies_held_out_documents(trained):
    docs, model = trained
    scores = model.score(docs.where("doc_id >= 300")).collect()
    assert all((row.score >= 0.3) == (row.doc_id % 4 > 0) for row in scores)


def test_score_is_length_weighted_mean_of_line_scores(spark, trained):
    lines = [good_line(1, 60), good_line(2), bad_line(3), bad_line(4), good_line(5)]
    row = trained[1].score(documents(spark, ["\n\n".join(lines)])).first()
    assert [round(score) for score in row.line_scores] == [1, 1, 0, 0, 1]
    assert row.score == pytest.approx(
        np.average(row.line_scores, weights=list(map(len, lines)))
    )


def test_scores_edge_case_texts(spark, trained):
    texts = [*EDGE_CASE_TEXTS, f"{good_line(1)}\n" * 5000]
    scores = [
        row.score for row in sorted(trained[1].score(documents(spark, texts)).collect())
    ]
    assert scores[:3] == [0, 0, 0] and scores[-1] > 0.9
    assert all(0 <= score <= 1 for score in scores)
    assert trained[1].score(documents(spark, [])).collect() == []


def test_score_filter_matches_dataframe_scores_without_shuffle(
    spark, trained, tmp_path
):
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            make_line(seed)
            for seed in range(600)
            for make_line in (good_line, bad_line)
        ),
    ]
    documents(spark, texts).coalesce(1).write.parquet(str(tmp_path / "docs"))
    docs = spark.read.parquet(str(tmp_path / "docs"))
    model = trained[1]
    filtered_df = docs.where(model.score_of("text") >= 0.3).select(
        "doc_id", model.score_of("text")
    )
    expected_df = model.score(docs).where("score >= 0.3").drop("line_scores")
    assert dict(filtered_df.collect()) == pytest.approx(dict(expected_df.collect()))
    assert "Exchange" not in get_executed_plan(filtered_df)


@pytest.mark.parametrize(
    ("known", "least", "most"), [([], 0.5, 0.5), ([(0, 1)], 0.55, 1)]
)
def test_fits_model_with_zero_or_one_label(spark, known, least, most):
    docs = documents(spark, ["Some text."])
    assert (
        least
        <= fit_quality_model(docs, labels(spark, known)).score(docs).first().score
        <= most
    )
