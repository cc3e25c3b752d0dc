import math
import random
from collections import Counter, defaultdict
from functools import cache

import pytest

from backissue.llm.katz import KatzModel, fit_katz, good_turing_counts
from tests.llm.support import EDGE_CASE_TEXTS, documents, split_on_whitespace

START, END = "<START>", "<END>"


def generate_zipf_texts(count, seed):
    rng = random.Random(seed)
    return [
        " ".join(f"w{int(rng.paretovariate(0.5))}" for _ in range(rng.randrange(30)))
        for _ in range(count)
    ]


def brute_force(train_texts, order):
    """Return an in-memory reference Katz scorer that computes back-off weights by definition."""
    counts_by_context = defaultdict(Counter)
    for text in train_texts:
        tokens = [START, *split_on_whitespace(text), END]
        for end in range(1, len(tokens)):
            for start in range(max(0, end - order + 1), end + 1):
                counts_by_context[tuple(tokens[start:end])][tokens[end]] += 1
    histograms = defaultdict(Counter)
    for context, word_counts in counts_by_context.items():
        histograms[len(context)].update(word_counts.values())

    @cache
    def get_discounted_probs(context):
        discount_table = dict(
            enumerate(good_turing_counts(histograms[len(context)], 5))
        )
        discounted = {
            word: discount_table.get(count, count)
            for word, count in counts_by_context[context].items()
        }
        total = counts_by_context[context].total() + (
            discounted == counts_by_context[context]
        )
        return {word: count / total for word, count in discounted.items()}

    def get_probability(context, word):
        observed_probs = get_discounted_probs(context)
        if word in observed_probs:
            return observed_probs[word]
        leftover_mass = 1 - sum(observed_probs.values())
        if not context:
            return leftover_mass
        normalizer = 1 - sum(
            get_probability(context[1:], other) for other in observed_probs
        )
        return leftover_mass / normalizer * get_probability(context[1:], word)

    def score(text):
        tokens = [START, *split_on_whitespace(text), END]
        return sum(
            math.log10(
                get_probability(
                    tuple(tokens[max(0, end - order + 1) : end]), tokens[end]
                )
            )
            for end in range(1, len(tokens))
        )

    return score


def test_good_turing_total_discount_equals_singleton_count():
    histogram = {1: 1000, 2: 300, 3: 150, 4: 90, 5: 60, 6: 43}
    discounted = good_turing_counts(histogram, 5)
    assert discounted[1] == pytest.approx((0.6 - 0.258) / (1 - 0.258))
    assert sum(
        histogram[c] * (c - discounted[c]) for c in range(1, 6)
    ) == pytest.approx(1000)
    assert good_turing_counts({2: 7}, 3) == [0, 1, 2, 3]


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_match_brute_force_and_probabilities_sum_to_one(
    spark, tmp_path, no_broadcasts, order
):
    train_texts = (
        generate_zipf_texts(400, seed=1) + EDGE_CASE_TEXTS + ["always this pair"] * 9
    )
    vocabulary = sorted(
        {word for text in train_texts for word in split_on_whitespace(text)}
    )
    # Cover every possible next token: each known word, an out-of-vocabulary word and end of text.
    prefixes = ["w1 w2", "always this", "never seen"]
    probes = [
        f"{prefix} {word}"
        for prefix in prefixes
        for word in [*vocabulary, "unknown", ""]
    ]
    texts = train_texts + generate_zipf_texts(100, seed=2) + probes

    fit_katz(
        documents(spark, train_texts),
        str(tmp_path),
        order,
        n_shards=5,
        block_bytes=3000,
    )
    model = KatzModel.load(spark, str(tmp_path))
    rows = sorted(model.score(documents(spark, texts), block_bytes=9000).collect())

    reference_scorer = brute_force(train_texts, order)
    assert [row.score for row in rows] == pytest.approx(
        list(map(reference_scorer, texts)), rel=1e-9
    )
    assert [row.n_tokens for row in rows] == [
        len(split_on_whitespace(text)) + 1 for text in texts
    ]
    if order > 1:
        assert_contexts_sum_to_one(model)


def assert_contexts_sum_to_one(model):
    def apply_discount(count, order):
        discount_table = model.totals.discounted[order - 1]
        return discount_table[count] if count < len(discount_table) else count

    unigrams = {row.w1: row for row in model.table(1).collect()}
    unigram_probs = {
        w1: apply_discount(row["count"], 1) / model.totals.total
        for w1, row in unigrams.items()
    }
    unigram_probs[0] = model.totals.freed / model.totals.total
    bigram_counts = {
        (row.w1, row.w2): apply_discount(row["count"], 2)
        for row in model.table(2).collect()
    }
    for w1, context in unigrams.items():
        next_word_probs = (
            (
                bigram_counts[w1, w2] / context.total
                if (w1, w2) in bigram_counts
                else context.backoff * unigram_prob
            )
            for w2, unigram_prob in unigram_probs.items()
        )
        assert sum(next_word_probs) == pytest.approx(1, abs=1e-12)


def test_handles_empty_input_and_duplicate_rows(spark, tmp_path):
    model = fit_katz(documents(spark, []), str(tmp_path))
    rows = model.score(
        documents(spark, ["a b", "a b", None], ids=[7, 7, None])
    ).collect()
    assert Counter(map(tuple, rows)) == {(7, 3, 0, 0, 0): 2, (None, 1, 0, 0, 0): 1}
    assert model.score(documents(spark, [])).collect() == []
