"""Tests that duplicate taxonomy documents are flattened once without changing the rubric history.

The documents are synthetic, and some are intentionally malformed.
"""

import pytest

from backissue.plans.taxonomy import rubric_history
from tests.support.costs import count_rows_read, count_rows_shuffled
from tests.support.odd_tables import taxonomy
from tests.support.tables import write_file


def tree(*ids):
    return {"topics": [{"id": rubric_id} for rubric_id in ids]}


def write_log(data_dir, documents, n_files=1):
    rows = [taxonomy(0, body) | {"cycle_id": cycle_id} for cycle_id, body in documents]
    for i in range(n_files):
        path = data_dir / f"taxonomy_responses.parquet/{i}.parquet"
        write_file(path, "taxonomy_responses", rows[i::n_files])
    return str(data_dir)


def collect_rubric_versions(spark, data_dir):
    history = rubric_history(spark, data_dir).collect()
    return sorted(
        (row.id, row.version_no, row.from_cycle_id, row.to_cycle_id) for row in history
    )


def test_unchanged_taxonomy_is_not_flattened_every_cycle(spark, tmp_path):
    n_cycles, n_rubrics = 100, 100
    data_dir = write_log(
        tmp_path, [(n, tree(*range(n_rubrics))) for n in range(n_cycles)]
    )

    assert (
        count_rows_read(spark, lambda: collect_rubric_versions(spark, data_dir))
        < n_cycles * n_rubrics / 4
    )


def test_unchanged_taxonomy_is_not_reshuffled_across_cycles(spark, tmp_path):
    n_cycles, n_rubrics = 640, 1000
    document = tree(*range(n_rubrics))
    data_dir = write_log(
        tmp_path, [(n, document if n % 10 else "{") for n in range(n_cycles)]
    )

    assert count_rows_shuffled(
        spark, lambda: collect_rubric_versions(spark, data_dir)
    ) < 4 * (n_cycles + n_rubrics)


def test_duplicate_documents_across_large_cycle_id_gaps(spark, tmp_path):
    a, b, gap = tree("a"), tree("b"), 10**12
    documents = [(None, b), (-gap, a), (-1, a), (0, b), (1, b), (gap, b), (gap + 1, a)]
    documents += [(gap + 2, None), (gap + 3, a), (gap + 3, a), (2 * gap, b)]

    assert collect_rubric_versions(spark, write_log(tmp_path, documents)) == [
        ("0-up", 1, -gap, None),
        ("a", 1, -gap, 0),
        ("a", 2, gap + 1, 2 * gap),
        ("b", 1, 0, gap + 1),
        ("b", 2, 2 * gap, None),
    ]


@pytest.mark.parametrize(("size_limit", "n_files"), [("10m", 1), ("-1", 2)])
def test_duplicate_documents_mixed_with_invalid_documents(
    spark, tmp_path, configure, size_limit, n_files
):
    configure("spark.sql.autoBroadcastJoinThreshold", size_limit)
    a, b = tree("a"), tree("b")
    documents = [
        (None, a),
        (1, a),
        (2, "{"),
        (3, a),
        (4, None),
        (5, b),
        (5, b),
        (6, "{"),
    ]
    documents += [(7, a), (7, b), (8, ""), (9, a), (10, None), (11, tree("a", "a"))]

    assert collect_rubric_versions(spark, write_log(tmp_path, documents, n_files)) == [
        ("0-up", 1, 1, None),
        ("a", 1, 1, 5),
        ("a", 2, 7, None),
        ("b", 1, 5, 9),
    ]
