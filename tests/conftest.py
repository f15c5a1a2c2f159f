import os

import pytest

from tests.samples import make_dirty_tables, write_tables
from trialmetry.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.driver.memory": "6g",
        # On tables this small, the optimising JIT compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        # Use a time zone with DST to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """Return the sample data root for all scale factors. Tests on synthetic rows do not need it."""
    return os.environ.get("TEST_DATA_DIR") or pytest.skip("TEST_DATA_DIR is not set")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory):
    """Return a directory of small tables with nulls, duplicates, unusual text and edge cases."""
    return write_tables(tmp_path_factory.mktemp("messy"), **make_dirty_tables())


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "target")
