"""Tests for every named query on generated, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import worked_example
from tests.support.expected import QUERIES, assert_query_result
from tests.support.tables import assert_same_rows, collect_rows


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Run the selected cases concurrently, since scheduling overhead dominates small queries."""

    no_broadcast_spark = spark.newSession()
    no_broadcast_spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")

    def run_query(name, tables, is_large=False):
        return collect_rows(
            QUERIES[name](no_broadcast_spark if is_large else spark, folders[tables])
        )

    selected = [item for item in request.session.items if item.module is request.module]
    pool = ThreadPoolExecutor(6)
    yield {item: pool.submit(run_query, **item.callspec.params) for item in selected}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def rows(request, results):
    return results[request.node].result()


@pytest.mark.parametrize("tables", ["generated", "odd", "empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_returns_expected_rows(rows, folders, name, tables):
    assert_query_result(name, rows, folders[tables])
    assert rows or tables != "generated"


@pytest.mark.parametrize(("tables", "is_large"), [("odd", True)])
@pytest.mark.parametrize("name", QUERIES)
def test_query_returns_expected_rows_without_auto_broadcast(
    rows, folders, name, tables, is_large
):
    assert_query_result(name, rows, folders[tables])


@pytest.mark.parametrize("tables", ["worked"])
@pytest.mark.parametrize("name", worked_example.EXPECTED_RESULTS)
def test_query_matches_hand_computed_results(rows, name, tables):
    expected = [
        dict(zip(rows[0], row, strict=True))
        for row in worked_example.EXPECTED_RESULTS[name]
    ]

    assert_same_rows(rows, expected)


@pytest.mark.parametrize("tables", ["outage"])
@pytest.mark.parametrize(
    "name",
    [
        "delisted_articles",
        "initial_load",
        "link_history",
        "link_snapshot_diff",
        "merge_links_keep_failed",
        "publish_snapshot",
        "refresh_cycle",
        "refresh_links",
        "refresh_rubrics",
        "restart_link_refresh",
        "taxonomy_diff",
        "upsert_modified_articles",
    ],
)
def test_outage_is_not_treated_as_deletion(rows, folders, name, tables):
    assert_query_result(name, rows, folders[tables])
