import random
import re
from collections import Counter
from pathlib import Path

import pytest

from backissue.jobs.publishing import publish_if_valid
from backissue.operators.joins import split_by_bloom_filter
from backissue.schemas import text_columns
from backissue.sources.literals import create_literal_df
from backissue.sources.table import Part, Table
from tests.support.costs import count_rows_read
from tests.support.tables import make_df

SCHEMA = text_columns("id", "title")


@pytest.fixture
def open_table(spark, tmp_path):
    return lambda **options: Table(
        spark, str(tmp_path / "a table"), SCHEMA, ["id"], **options
    )


def make_titles_df(spark, **titles_by_id):
    return make_df(spark, id=list(titles_by_id), title=list(titles_by_id.values()))


def content(df):
    return sorted(map(tuple, df.collect()))


def test_create_if_absent_is_idempotent_and_missing_table_is_readable(
    spark, open_table
):
    assert open_table().read().schema == SCHEMA
    assert open_table().create_if_absent()
    open_table().append(make_titles_df(spark, a="kept"))

    assert not open_table().create_if_absent()
    assert content(open_table().read()) == [("a", "kept")]


def test_readers_have_snapshot_isolation_across_publish(spark, open_table):
    writer, reader = open_table(), open_table()
    writer.overwrite(make_titles_df(spark, a="old"), cycle_id=1)
    snapshot_df = reader.read()

    staged_part = writer.stage(make_titles_df(spark, b="new"))
    assert content(reader.read()) == [("a", "old")]
    writer.publish(staged_part, cycle_id=2)

    assert content(reader.read()) == [("b", "new")]
    assert reader.version().labels == {"cycle_id": 2}
    assert content(snapshot_df) == [("a", "old")]


def test_partially_failed_write_leaves_table_unchanged(spark, open_table):
    open_table().overwrite(make_titles_df(spark, a="old"))
    ids_df = spark.range(0, 4, 1, 4)
    failing_df = ids_df.selectExpr(
        "string(id) AS id", "string(assert_true(id < 3)) AS title"
    )

    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        open_table().upsert(failing_df)

    assert content(open_table().read()) == [("a", "old")]


@pytest.mark.parametrize("ids", [[], ["b", "b"], ["b", None]])
def test_publish_rejects_empty_extract_and_duplicate_or_null_keys(
    spark, open_table, ids
):
    table = open_table()
    table.overwrite(make_titles_df(spark, a="old"))

    extract_df = create_literal_df(spark, [{"id": value} for value in ids], SCHEMA)

    assert publish_if_valid(table, table.stage(extract_df))
    assert content(table.read()) == [("a", "old")]


@pytest.mark.usefixtures("no_broadcasts")
def test_interleaved_appends_and_upserts_match_reference_dict(spark, open_table):
    rng = random.Random(3)
    table = open_table(max_parts=3)
    expected = {f"k{i}": rng.randbytes(200).hex() for i in range(300)}
    base_part = table.overwrite(make_titles_df(spark, **expected).repartition(10))
    for step in range(7):
        changes = {f"new{step}": "added"}
        if step % 3:
            changes |= {f"k{rng.randrange(3)}": f"step {step}", f"new{step - 1}": None}
        (table.upsert if step % 3 else table.append)(make_titles_df(spark, **changes))
        expected |= changes

        assert content(open_table().read()) == sorted(expected.items())
        assert len(table.version().parts) <= 3
    assert table.count() == len(expected)
    first_part = table.version().parts[0]
    assert (
        first_part.path == base_part.path and len(first_part.files) >= 7
    ), "small changes never rewrite the bulk"

    table.compact()
    (compacted_dir,) = table.addresses(*table.version().parts)
    assert content(spark.read.parquet(compacted_dir)) == sorted(expected.items())


@pytest.mark.usefixtures("no_broadcasts")
def test_read_after_upsert_is_plain_parquet_scan(spark, open_table, tmp_path, capsys):
    make_titles_df(spark, a="old", b="kept").coalesce(1).write.parquet(
        str(tmp_path / "100% a+b")
    )
    table = open_table()
    table.create_if_absent([Part(str(tmp_path / "100% a+b"))])

    table.upsert(make_titles_df(spark, a="new", c="added"))

    table.read().explain()
    assert not re.search("Exchange|Join|Union", capsys.readouterr().out)
    parquet_df = spark.read.parquet(*table.addresses(*table.version().parts))
    assert content(parquet_df) == [("a", "new"), ("b", "kept"), ("c", "added")]


@pytest.mark.parametrize(("size_limit", "n_scans"), [("10m", 2), ("20k", 2), ("-1", 3)])
def test_large_upsert_limits_table_scans_and_keeps_bloom_false_positives(
    spark, open_table, configure, size_limit, n_scans
):
    configure("spark.sql.autoBroadcastJoinThreshold", size_limit)
    n_rows, table = 200_000, open_table()
    table.overwrite(
        spark.range(0, n_rows, 1, 4).selectExpr("string(id) AS id", "'old' AS title")
    )
    changes_df = spark.range(0, n_rows, 10, 1).selectExpr(
        "string(id) AS id", "'new' AS title"
    )
    candidates_df, _ = split_by_bloom_filter(table.read(), changes_df.select("id"))
    assert candidates_df.count() > changes_df.count()

    n_read = count_rows_read(spark, lambda: table.upsert(changes_df))

    assert n_read // n_rows == n_scans
    assert content(table.read()) == sorted(
        (str(i), "old" if i % 10 else "new") for i in range(n_rows)
    )


@pytest.mark.parametrize("size_limit", ["10m", "4k", "-1"])
def test_upsert_replaces_all_duplicates_and_never_matches_null_keys(
    spark, open_table, configure, size_limit
):
    def to_df(pairs):
        return create_literal_df(
            spark, [{"id": key, "title": title} for key, title in pairs], SCHEMA
        )

    configure("spark.sql.autoBroadcastJoinThreshold", size_limit)
    table = open_table()
    unchanged = [
        (None, "kept"),
        (None, "kept"),
        ("", None),
        ("b", "kept"),
        ("b", "kept"),
    ]
    table.append(to_df([("a", "old"), ("a", "old"), *unchanged]))
    table.append(to_df([("a", "old"), ("c", "kept")]))
    table.append(to_df([("d", "old")]))
    changes = [("a", "new"), ("a", "new"), ("d", None), (None, "added")]
    changes += [(str(i), "added") for i in range(4000)]

    table.upsert(to_df(changes))
    table.upsert(to_df([]))

    expected = [*unchanged, ("c", "kept"), *changes]
    assert Counter(map(tuple, table.read().collect())) == Counter(expected)
    assert table.count() == len(expected)


def test_compacted_part_no_longer_restricts_upsert_scope(spark, open_table):
    table = open_table(max_parts=1)
    table.append(make_titles_df(spark, a="kept"))
    appended_part = table.append(make_titles_df(spark, b="old"))

    table.upsert(make_titles_df(spark, b="new"), within=appended_part)

    assert content(table.read()) == [("a", "kept"), ("b", "new")]
    assert table.added_since(1) is None


def test_restaging_discards_unpublished_part(spark, open_table):
    unpublished_part = open_table().stage(make_titles_df(spark, a="abandoned"))

    open_table().overwrite(make_titles_df(spark, a="new"))

    assert open_table().unused_folders() == []
    with pytest.raises(ValueError, match="not staged"):
        open_table().publish(unpublished_part)
    assert content(open_table().read()) == [("a", "new")]


def test_release_deletes_only_parts_written_by_same_instance(
    spark, open_table, tmp_path
):
    make_titles_df(spark, a="seed").write.parquet(str(tmp_path / "seed"))
    other_writer, table = open_table(), open_table()
    other_writer.create_if_absent([Part(str(tmp_path / "seed"))])
    other_part = other_writer.overwrite(make_titles_df(spark, a="0"))
    own_parts = [table.overwrite(make_titles_df(spark, a=title)) for title in "123"]

    table.release(kept_versions=2)

    exists = [
        Path(tmp_path, "a table", part.path).exists()
        for part in [other_part, *own_parts]
    ]
    assert exists == [True, False, True, True]
    assert (tmp_path / "seed").exists()
    assert table.unused_folders(kept_versions=2) == table.addresses(other_part)
