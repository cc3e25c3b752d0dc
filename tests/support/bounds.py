"""Validate approximate and ML queries against exact results and held-out labels."""

import heapq
import math
from collections import Counter, defaultdict

from tests.support import reading as read
from tests.support.reading import group_by


def approx_fetch_latency(rows, tables):
    exact_latencies = defaultdict(list)
    for endpoint, responses in (
        ("taxonomy", tables.taxonomy_responses),
        ("listing", read.once(tables.listing_responses)),
        ("article", read.once(tables.article_responses)),
    ):
        for response in responses:
            if response["elapsed_ms"] is not None:
                exact_latencies[endpoint, response["fetched_at"].date()].append(
                    response["elapsed_ms"]
                )
    assert sorted((row["endpoint"], row["fetch_date"]) for row in rows) == sorted(
        exact_latencies
    )
    for row in rows:
        latencies = sorted(exact_latencies[row["endpoint"], row["fetch_date"]])
        assert (row["n_responses"], row["max_ms"]) == (len(latencies), latencies[-1])
        for percentile in (50, 95, 99):
            min_rank = max(math.floor((percentile / 100 - 0.005) * len(latencies)), 1)
            max_rank = math.ceil((percentile / 100 + 0.005) * len(latencies))
            assert row[f"p{percentile}_ms"] in latencies[min_rank - 1 : max_rank]


def approx_rubric_reach(rows, tables):
    articles = defaultdict(set)
    cycles = defaultdict(set)
    for response in tables.listing_responses:
        for rubric_id, object_id in read.extract_article_pairs(
            read.parse_links(response)
        ):
            for key in ((False, rubric_id), (True, None)):
                articles[key].add(object_id)
                cycles[key].add(response["cycle_id"])
    assert Counter((row["is_total"], row["rubric_id"]) for row in rows) == Counter(
        articles.keys()
    )
    for row in rows:
        key = row["is_total"], row["rubric_id"]
        assert row["n_cycles"] == len(cycles[key])
        assert abs(row["approx_articles"] - len(articles[key])) <= 0.05 * len(
            articles[key]
        )


def related_articles(rows, tables):
    assert_most_similar(
        rows, read.rubrics_by_article(tables.rubrics_objects), min_share=1
    )


def assert_most_similar(rows, sets, min_share):
    """Check each pair's Jaccard similarity and the total across all pairs.

    The total must be at least ``min_share`` of the total for each item's exact top five matches.
    """
    neighbors_by_item = defaultdict(dict)
    for item, neighbor, n_shared, similarity in map(dict.values, rows):
        assert item != neighbor and neighbor not in neighbors_by_item[item]
        assert n_shared == len(sets[item] & sets[neighbor])
        assert similarity == n_shared / len(sets[item] | sets[neighbor]) >= 0.5
        neighbors_by_item[item][neighbor] = similarity
    assert all(len(neighbors) <= 5 for neighbors in neighbors_by_item.values())

    optimal_total = 0
    for item, members in sets.items():
        similarities = (
            len(members & s) / len(members | s)
            for other, s in sets.items()
            if other != item
        )
        optimal_total += sum(
            value for value in heapq.nlargest(5, similarities) if value >= 0.5
        )
    assert sum(row["similarity"] for row in rows) >= min_share * optimal_total - 1e-6


def _expected_split(obj_id, labels):
    if not labels:
        return "unlabeled"
    return "held_out" if obj_id.endswith(("0", "1")) else "training"


def _assert_predictions(rows, labels, label_col, n, min_gain):
    """Check that each non-training article gets ``n`` training labels (all, if there are fewer).

    With at least 100 held-out articles, predictions must also outperform the
    most-frequent-labels baseline by a factor of ``min_gain``.
    """
    splits = {
        obj_id: _expected_split(obj_id, article_labels)
        for obj_id, article_labels in labels.items()
    }
    training_ids = {obj_id for obj_id in labels if splits[obj_id] == "training"}
    label_counts = Counter(label for obj_id in training_ids for label in labels[obj_id])
    predictions_by_id = group_by(rows, "obj_id")
    assert set(predictions_by_id) == (
        labels.keys() - training_ids if label_counts else set()
    )
    for obj_id, predictions in predictions_by_id.items():
        assert (
            len(predictions)
            == len({row[label_col] for row in predictions} & set(label_counts))
            == min(n, len(label_counts))
        )
        assert {row["subset"] for row in predictions} == {splits[obj_id]}

    held_out_ids = [obj_id for obj_id in labels if splits[obj_id] == "held_out"]
    if len(held_out_ids) >= 100:
        baseline_labels = {label for label, _ in label_counts.most_common(n)}
        n_hits = sum(row[label_col] in labels[row["obj_id"]] for row in rows)
        assert n_hits >= min_gain * sum(
            len(baseline_labels & labels[obj_id]) for obj_id in held_out_ids
        )


def suggest_rubrics(rows, tables):
    listed_rubrics = read.rubrics_by_article(tables.rubrics_objects)
    labels = {
        article["obj_id"]: listed_rubrics[article["obj_id"]]
        for article in read.filter_loaded(tables.articles)
    }
    _assert_predictions(rows, labels, "rubric_id", n=3, min_gain=1.5)
    for predictions in group_by(
        sorted(rows, key=lambda row: row["seq_no"]), "obj_id"
    ).values():
        scores = [row["score"] for row in predictions]
        assert [row["seq_no"] for row in predictions] == list(
            range(1, len(predictions) + 1)
        )
        assert scores == sorted(scores, reverse=True) and all(
            map(math.isfinite, scores)
        )


def fill_missing_projects(rows, tables):
    labels = {}
    for article in read.filter_loaded(tables.articles):
        first_project = (read.objects(article["projects"]) or [{}])[0]
        labels[article["obj_id"]] = {read.text(first_project, "id")} - {None}
    _assert_predictions(rows, labels, "project_id", n=1, min_gain=2)
    for row in rows:
        assert {row["true_project_id"]} - {None} == labels[row["obj_id"]]
        assert 0 <= row["confidence"] <= 1


def discover_topics(rows, tables):
    _assert_topics(
        rows, {article["obj_id"] for article in read.filter_loaded(tables.articles)}
    )


def feature_topics(rows, tables):
    _assert_topics(rows, {article["article_id"] for article in tables.feature_articles})
    assert any(row["is_candidate"] for row in rows) or not tables.feature_articles


def _assert_topics(rows, ids):
    assert len(group_by(rows, "topic_id")) == len(rows)
    for row in rows:
        assert row["keywords"] and row["example_id"] in ids
        assert 0 < row["n_articles"] <= len(ids) and 0 <= row["coverage"] <= 1
        assert not (row["is_candidate"] and row["coverage"] >= 0.5)
    if len(ids) >= 100:
        assert any(
            row["coverage"] >= 0.5 for row in rows
        ), "existing rubrics are themes too"
