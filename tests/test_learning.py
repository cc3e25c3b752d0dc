"""Tests for the machine learning queries, using synthetic articles with known topic vocabularies."""

import itertools
import random
import string

from backissue.plans import editorial, suggestions
from tests.support.odd_tables import article, make_link, make_listing_entries, listing
from tests.support.tables import assert_same_rows, collect_rows, write_tables

THEMES = [
    "harvest",
    "orbit",
    "chess",
    "ballet",
    "railway",
    "glacier",
    "tariff",
    "vaccine",
]


def generate_themed_articles():
    rng = random.Random(1)
    for i in range(400):
        theme = rng.choice(THEMES)
        theme_words = [theme + suffix for suffix in rng.sample("abcdefghijkl", 7)]
        common_words = [
            "word" + rng.choice("abcdefgh") + rng.choice("abcdefgh") for _ in range(6)
        ]
        yield theme, article(
            str(i),
            full_text=f"<p class='x'>{' '.join(common_words + theme_words)}&nbsp;</p>",
        )


def test_topic_without_rubric_is_flagged_as_candidate(spark, tmp_path):
    labeled_articles = list(generate_themed_articles())
    links = [make_link("catch-all", row["obj_id"]) for _, row in labeled_articles]
    links += [
        make_link(theme, row["obj_id"])
        for theme, row in labeled_articles
        if theme != "chess"
    ]
    folder = write_tables(
        tmp_path, articles=[row for _, row in labeled_articles], rubrics_objects=links
    )

    topics = collect_rows(suggestions.discover_topics(spark, folder))

    assert {topic["keywords"][0][:-1] for topic in topics} >= set(THEMES)
    assert {topic["keywords"][0][:-1] for topic in topics if topic["is_candidate"]} == {
        "chess"
    }


def test_rare_word_topic_is_discovered_in_large_vocabulary(spark, tmp_path):
    rng = random.Random(2)
    vocabulary = map("".join, itertools.product(string.ascii_lowercase, repeat=4))
    texts = [[] for _ in range(2000)]
    for word in itertools.islice(vocabulary, 55_000):
        for text in rng.sample(texts, rng.choice([5, 6, 25])):
            text.append(word)
    for text in texts[:50]:
        text += [
            f"comet{suffix}" for suffix in rng.sample(string.ascii_lowercase[:20], 8)
        ]
    articles = [
        article(str(i), full_text=" ".join(text)) for i, text in enumerate(texts)
    ]
    links = [make_link(str(i % 7), str(i)) for i in range(len(texts))]
    folder = write_tables(tmp_path, articles=articles, rubrics_objects=links)

    (topic,) = (
        suggestions.discover_topics(spark, folder).where("n_articles >= 10").collect()
    )

    assert topic.is_candidate and topic.n_articles == 50
    assert {keyword[:-1] for keyword in topic.keywords} == {"comet"}


def test_suggestions_are_correct_and_ignore_held_out_labels(spark, tmp_path):
    themes = {row["obj_id"]: theme for theme, row in generate_themed_articles()}
    articles = [row for _, row in generate_themed_articles()]

    def get_suggestions(name, label_fn):
        links = [make_link(label_fn(obj_id), obj_id) for obj_id in themes]
        folder = write_tables(tmp_path / name, articles=articles, rubrics_objects=links)
        return collect_rows(suggestions.suggest_rubrics(spark, folder))

    baseline_results = get_suggestions("honest", themes.get)
    mislabeled_results = get_suggestions(
        "misled", lambda obj_id: "wrong" if obj_id[-1] in "01" else themes[obj_id]
    )

    assert len(baseline_results) == 80 * 3
    assert all(
        row["rubric_id"] == themes[row["obj_id"]]
        for row in baseline_results
        if row["seq_no"] == 1
    )
    assert_same_rows(mislabeled_results, baseline_results)


def test_approx_reach_is_within_tolerance_and_ignores_duplicate_ids(spark, tmp_path):
    ids = range(30_000)
    responses = [
        listing(1, "once", make_listing_entries(*ids)),
        listing(1, "twice", make_listing_entries(*ids)),
    ]
    responses.append(listing(2, "twice", make_listing_entries(*ids[::-2])))
    folder = write_tables(tmp_path, listing_responses=responses)

    reach = editorial.approx_rubric_reach(spark, folder).collect()

    (estimate,) = {row.approx_articles for row in reach}
    assert abs(estimate - len(ids)) < 0.03 * len(ids)
