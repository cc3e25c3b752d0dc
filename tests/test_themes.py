"""Tests for theme detection on synthetic texts with known word co-occurrence counts."""

from backissue.operators.themes import find_themes
from tests.support.tables import make_df


def make_cooccurring_texts(prefix, n_texts, n_both):
    """Build texts where two words each occur ``n_texts`` times and co-occur ``n_both`` times."""
    first, second = f"{prefix}a", f"{prefix}b"
    return [[first, second]] * n_both + [[first], [second]] * (n_texts - n_both)


def collect_theme_sizes(spark, texts):
    _, themes_df = find_themes(
        make_df(spark, obj_id=list(map(str, range(len(texts)))), words=texts)
    )
    return {row.theme: row.n_articles for row in themes_df.collect()}


def test_finds_all_weakly_cooccurring_word_pairs(spark):
    texts = [
        text
        for i in range(30)
        for text in make_cooccurring_texts(i, n_texts=60, n_both=12)
    ]

    assert collect_theme_sizes(spark, texts) == {f"{i}a": 12 for i in range(30)}


def test_similarity_of_frequent_words_is_exact(spark):
    # Two words that share 160 of their 1,080 texts each have a Jaccard similarity of exactly 0.08.
    texts = [
        text
        for i in range(20)
        for text in make_cooccurring_texts(i, 1080, n_both=160 - i % 2)
    ]

    assert collect_theme_sizes(spark, texts) == {f"{i}a": 160 for i in range(0, 20, 2)}


def test_cooccurrence_is_counted_once_for_text_split_across_tasks(spark, no_broadcasts):
    texts = [
        text
        for i in range(30)
        for text in make_cooccurring_texts(i, 108, n_both=16 - i % 2)
    ]
    # Move one co-occurrence of each pair into a single long text that contains every pair.
    for i in range(30):
        texts.remove([f"{i}a", f"{i}b"])
    texts.append([f"{i}{suffix}" for i in range(500) for suffix in "ab"])
    # Pad with unique words so the long text is a small share of the corpus and no pair is
    # dropped as a chance co-occurrence.
    texts.append([f"once{i}" for i in range(100_000)])

    assert set(collect_theme_sizes(spark, texts)) == {f"{i}a" for i in range(0, 30, 2)}
