import json
import uuid

import pytest

from backissue.cli import main
from tests.support import odd_tables
from tests.support.expected import assert_query_result
from tests.support.tables import collect_rows, write_file
from tests.test_fetching import publish

pytestmark = pytest.mark.usefixtures("spark")


def read_json_output(capsys):
    return [json.loads(line) for line in capsys.readouterr().out.splitlines()]


def test_stages_run_individually_and_produce_queryable_archive(
    spark, folders, tmp_path, capsys
):
    archive_dir = str(tmp_path / "archive")
    path_args = ["--data", folders["odd"], "--archive", archive_dir]

    for command in ("rubrics", "links", "articles", "retry", "upsert"):
        assert main([command, *path_args]) == 0
    assert {report["outcome"] for report in read_json_output(capsys)} == {"published"}

    main(
        [
            "query",
            "count_pending",
            "--data",
            archive_dir,
            "--output",
            str(tmp_path / "result"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "result")).first().n_pending == 0

    main(["folders", "--compact", *path_args])
    assert [len(table["live"]) for table in read_json_output(capsys)] == [1, 1, 1]


def test_rejected_extract_fails_and_reports_reason(folders, tmp_path, capsys):
    assert main(["load", "--data", folders["empty"], "--archive", str(tmp_path)]) == 1

    (report,) = read_json_output(capsys)
    assert report["stage"] == "rubrics" and "empty" in report["reason"]


def test_export_and_stream_write_to_output_path(spark, folders, tmp_path):
    write_file(
        tmp_path / "batch_log.parquet/1.parquet", "batch_log", odd_tables.BATCH_LOG
    )

    main(
        [
            "export",
            "typed-articles",
            "--data",
            folders["odd"],
            "--output",
            f"{tmp_path}/typed",
        ]
    )
    main(
        [
            "stream",
            "load-sessions",
            "--data",
            str(tmp_path),
            "--output",
            f"{tmp_path}/sessions",
        ]
    )

    assert spark.read.parquet(f"{tmp_path}/typed").count() == 6
    sessions_df = spark.read.parquet(f"{tmp_path}/sessions/table/parts/*")
    assert_query_result(
        "stream_load_sessions", collect_rows(sessions_df), folders["odd"]
    )


def test_help_includes_query_descriptions(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])

    assert (
        "new_article_ids\n    The linked articles that are not stored"
        in capsys.readouterr().out
    )
