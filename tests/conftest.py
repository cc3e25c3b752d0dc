import os
from pathlib import Path

import pytest

from backissue.session import build_session
from backissue.sources.dataset import Dataset
from tests.support import odd_tables, worked_example
from tests.support.tables import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        {
            # Retry a failed task once to mimic cluster behavior.
            "spark.master": "local[*, 2]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"-XX:+UseParallelGC -Dderby.system.home={base_dir}",
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.sql.shuffle.partitions": "8",
            "spark.buffer.pageSize": "1m",
            # Use a time zone with DST to verify that results do not depend on the session zone.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Yield a setter for session options. Teardown unsets them without restoring prior values."""
    config_keys = []

    def set_option(name, value):
        config_keys.append(name)
        spark.conf.set(name, value)

    yield set_option
    for name in config_keys:
        spark.conf.unset(name)


@pytest.fixture
def many_partitions(configure):
    """Disable AQE coalescing so small shuffles keep multiple partitions, as on a cluster."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture
def no_broadcasts(configure):
    """Disable automatic broadcast joins to simulate large tables."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture(scope="session")
def folders(tmp_path_factory):
    """Return the input directories for the generated, hand-written and empty datasets."""
    return {
        "generated": str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"),
        "odd": write_tables(tmp_path_factory.mktemp("odd"), **odd_tables.ALL_TABLES),
        "outage": write_tables(
            tmp_path_factory.mktemp("outage"), **odd_tables.OUTAGE_TABLES
        ),
        "worked": write_tables(
            tmp_path_factory.mktemp("worked"), **worked_example.TABLES
        ),
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture
def odd(spark, folders):
    return Dataset(spark, folders["odd"])
