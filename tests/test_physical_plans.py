"""Tests for physical plan properties that affect performance on large tables."""

import math
import random
import re

import pytest

from backissue.operators.responses import join_earliest_response
from backissue.operators.themes import find_themes
from tests.support.expected import QUERIES
from tests.support.odd_tables import article, make_link, listing, response
from tests.support.tables import make_df, write_tables

N_BULKY_ROWS, BULKY_BYTES = 200, 20_000


@pytest.fixture(scope="module")
def bulky_tables(tmp_path_factory):
    """Write synthetic rows with large incompressible payloads. Only two articles have responses."""
    rng = random.Random(1)
    payloads = [
        "".join(rng.choices("0123456789+-*/%", k=BULKY_BYTES))
        for _ in range(N_BULKY_ROWS)
    ]
    responses = [
        response(str(i % 2), i, {"obj_id": i % 2, "title": p})
        for i, p in enumerate(payloads)
    ]
    listings = [listing(1, "10", [{"id": p}]) for p in payloads]
    articles = [
        article(str(i), full_text=f"some words {p}")
        for i, p in enumerate(payloads, start=1)
    ]
    return write_tables(
        tmp_path_factory.mktemp("bulky"),
        articles=[article("0", None), *articles],
        rubrics_objects=[make_link("10", row["obj_id"]) for row in articles],
        article_responses=responses + responses[:1],
        listing_responses=listings + listings[:1],
    )


def get_shuffle_write_bytes(spark):
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorSummary("driver").totalShuffleWrite()


@pytest.fixture
def plan_of(spark, folders, capsys):
    def explain(name):
        QUERIES[name](spark, folders["odd"]).explain("formatted")
        return capsys.readouterr().out

    return explain


def test_new_article_ids_reads_only_key_columns(plan_of):
    plan = plan_of("new_article_ids")

    assert "LeftAnti" in plan and "EqualTo(kind,article)" in plan
    assert set(re.findall("ReadSchema: (.*)", plan)) == {
        "struct<object_id:string,kind:string>",
        "struct<obj_id:string>",
    }


def test_fetch_latency_prunes_body_column(plan_of):
    assert "body" not in plan_of("approx_fetch_latency")


@pytest.mark.parametrize(
    "name",
    [
        "parse_article_responses",
        "reconcile_articles",
        "stuck_requests",
        "flatten_taxonomy",
    ],
)
def test_body_is_parsed_once_without_python_udfs(plan_of, name):
    plan = plan_of(name)

    assert plan.count("parseJson") == 1
    assert "Python" not in plan and "Arrow" not in plan


@pytest.mark.parametrize("name", ["latest_per_rubric", "audit_sample"])
def test_top_n_limit_is_applied_before_shuffle(plan_of, name):
    assert re.search(r"row_number\(\), \d+, Partial", plan_of(name))


@pytest.mark.parametrize(
    "name", ["load_progress", "story_timelines", "plan_request_batches"]
)
def test_windows_run_per_range_partition_or_over_range_summaries(plan_of, name):
    windows = re.findall(
        r"windowspecdefinition\((.*?)specifiedwindowframe", plan_of(name)
    )

    assert windows and all("_range" in window for window in windows)


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize(
    "name", ["new_article_ids", "orphan_audit", "reconcile_articles"]
)
def test_joins_respect_broadcast_threshold(plan_of, name):
    assert "Broadcast" not in plan_of(name)


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize(
    "name",
    [
        "bulk_append",
        "canonical_json",
        "drain_pending",
        "explode_links",
        "json_field_as_text",
        "parse_array_or_empty",
        "parse_article_responses",
        "suggest_rubrics",
        "update_by_key",
    ],
)
def test_bodies_and_texts_are_not_shuffled(spark, bulky_tables, name):
    bytes_before = get_shuffle_write_bytes(spark)

    QUERIES[name](spark, bulky_tables).write.format("noop").mode("append").save()

    assert (
        get_shuffle_write_bytes(spark) - bytes_before < 0.1 * N_BULKY_ROWS * BULKY_BYTES
    )


def test_join_earliest_response_does_not_broadcast_bodies(odd):
    requests_df = odd.read("articles").selectExpr("obj_id AS request_id")
    joined_df = join_earliest_response(requests_df, odd.read("article_responses"))

    joined_df.collect()

    plan = joined_df._jdf.queryExecution().executedPlan().toString()
    assert set(re.findall(r"(\w+Join) .*LeftOuter", plan)) == {"SortMergeJoin"}


def test_reconcile_articles_does_not_broadcast_texts(plan_of):
    plan = plan_of("reconcile_articles")

    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_word_pairs_are_not_shuffled_as_rows(spark):
    rng, n_texts, n_words = random.Random(1), 60, 400
    texts = [
        [f"w{i}" for i in rng.sample(range(5000), n_words)] for _ in range(n_texts)
    ]
    bytes_before = get_shuffle_write_bytes(spark)

    find_themes(make_df(spark, obj_id=list(map(str, range(n_texts))), words=texts))

    assert get_shuffle_write_bytes(spark) - bytes_before < 4 * n_texts * math.comb(
        n_words, 2
    )
