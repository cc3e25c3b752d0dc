"""Tests for word co-occurrence counts on synthetic texts, using small task and pass sizes."""

import itertools
import random
from collections import Counter

import pytest

from backissue.operators import cooccurrence
from backissue.operators.cooccurrence import count_cooccurrences
from tests.support.tables import make_df


def test_counts_are_exact_and_task_size_is_bounded(spark):
    rng = random.Random(1)
    texts = [set(rng.choices(range(400), weights=range(400), k=60)) for _ in range(60)]
    doc_freq_by_word = Counter(word for text in texts for word in text)
    ranked_words = sorted(doc_freq_by_word, key=doc_freq_by_word.get)
    texts, doc_freqs = [
        sorted(map(ranked_words.index, text)) for text in texts
    ], sorted(doc_freq_by_word.values())
    rows = [
        (text_no, word, doc_freqs[word])
        for text_no, text in enumerate(texts)
        for word in text
    ]
    occurrences_df = make_df(
        spark, **dict(zip(["text_no", "word_no", "n_texts"], map(list, zip(*rows))))
    )
    expected_counts = Counter(
        pair for text in texts for pair in itertools.combinations(text, 2)
    )
    tracker = spark.sparkContext.statusTracker()
    previous_job_ids = set(tracker.getJobIdsForGroup())

    actual = count_cooccurrences(
        occurrences_df, len(rows), 3, 0.08, rows_per_task=2000
    ).collect()

    pairs = {(a, b) for a, b, _ in actual}
    assert sorted(map(tuple, actual)) == sorted(
        (*pair, expected_counts[pair]) for pair in pairs
    )
    assert pairs >= {
        (a, b)
        for (a, b), n in expected_counts.items()
        if n >= 3 and n / (doc_freqs[a] + doc_freqs[b] - n) >= 0.08
    }
    jobs = map(tracker.getJobInfo, set(tracker.getJobIdsForGroup()) - previous_job_ids)
    stages = [tracker.getStageInfo(stage) for job in jobs for stage in job.stageIds]
    n_passes = 2
    assert (
        max(stage.numTasks for stage in stages if stage) * n_passes * 2000
        > 0.9 * expected_counts.total()
    )


def test_word_occurrence_rows_are_shuffled_only_once(spark):
    n_texts, n_words = 2000, 20
    occurrences_df = spark.range(n_texts * n_words).selectExpr(
        f"id DIV {n_words} AS text_no",
        f"id % {n_words} AS word_no",
        f"{n_texts}L AS n_texts",
    )
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    previous_job_ids = set(tracker.getJobIdsForGroup())

    actual = count_cooccurrences(occurrences_df, n_texts * n_words, 3, 0.08).collect()

    pairs = itertools.combinations(range(n_words), 2)
    assert sorted(map(tuple, actual)) == [(*pair, n_texts) for pair in pairs]
    context.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, set(tracker.getJobIdsForGroup()) - previous_job_ids)
    # A long-running session evicts skipped stages from the status store.
    retained_stage_ids = filter(
        tracker.getStageInfo, {stage for job in jobs for stage in job.stageIds}
    )
    stages = map(context.statusStore().lastStageAttempt, retained_stage_ids)
    n_shuffled = sum(stage.shuffleWriteRecords() for stage in stages)
    assert n_texts * n_words <= n_shuffled < 1.25 * n_texts * n_words


@pytest.mark.parametrize("first_no", [0, 250, 65_530])
def test_counts_accumulate_across_steps_for_any_word_id_width(
    spark, monkeypatch, first_no
):
    monkeypatch.setattr(cooccurrence, "_PAIRS_PER_STEP", 7)
    # Each word occurs in the first doc_freq texts, so a pair's count is its lower document frequency.
    doc_freqs = dict(
        enumerate([2, 3, 4, 4, 8, 20, 37, 38, 50, 51, 100, 101], start=first_no)
    )
    rows = [
        (text_no, word, doc_freq)
        for word, doc_freq in doc_freqs.items()
        for text_no in range(doc_freq)
    ]
    occurrences_df = make_df(
        spark, **dict(zip(["text_no", "word_no", "n_texts"], map(list, zip(*rows))))
    )

    actual = count_cooccurrences(occurrences_df, len(rows), 3, 0.08).collect()

    pairs = {(a, b) for a, b, _ in actual}
    assert sorted(map(tuple, actual)) == sorted((a, b, doc_freqs[a]) for a, b in pairs)
    assert pairs >= {
        (a, b)
        for a, b in itertools.combinations(doc_freqs, 2)
        if doc_freqs[a] >= 3 and doc_freqs[a] / doc_freqs[b] >= 0.08
    }
