from pathlib import Path
from types import SimpleNamespace

import pytest

from backissue.plans.monitoring import run_summary
from backissue.session import build_session, checkpoint, get_checkpoint_dir, spooled
from tests.support.expected import assert_query_result
from tests.support.tables import collect_rows


def list_checkpoint_files(spark):
    return set(Path(spark.conf.get("spark.checkpoint.dir")).rglob("part-*"))


def test_defaults_do_not_override_user_config(spark):
    assert build_session().conf.get("spark.sql.session.timeZone") == "America/New_York"


def test_cluster_requires_explicit_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_checkpoint_writes_to_configured_dir(spark):
    files_before = list_checkpoint_files(spark)

    checkpointed_df = checkpoint(spark.range(10))

    assert list_checkpoint_files(spark) - files_before
    assert checkpointed_df.count() == 10


def test_spooled_cleans_up_only_its_own_files(spark):
    checkpointed_df = checkpoint(spark.range(10))
    files_before = list_checkpoint_files(spark)

    with spooled(checkpointed_df) as (spooled_df, n_rows):
        assert list_checkpoint_files(spark) - files_before
        assert spooled_df.count() == n_rows == 10

    assert not list_checkpoint_files(spark) - files_before
    assert checkpointed_df.count() == 10


def test_checkpoint_joins_with_its_source_when_aqe_is_disabled(
    spark, folders, configure
):
    configure("spark.sql.adaptive.enabled", "false")

    assert_query_result(
        "run_summary", collect_rows(run_summary(spark, folders["odd"])), folders["odd"]
    )
