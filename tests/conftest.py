import os
import tempfile

import pytest

from opsframe.session import build_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def data_dir() -> str:
    return data_root()


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", app_name="opsframe-tests", shuffle_partitions=8, extra={"spark.ui.enabled": "false"})
    session.sparkContext.setLogLevel("ERROR")
    sc = session.sparkContext
    if not sc.getCheckpointDir():
        configured = session.conf.get("spark.checkpoint.dir", None)
        sc.setCheckpointDir(configured or tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture
def scratch():
    """A fresh folder per test."""
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture
def tables(spark, scratch):
    """Write small hand-built tables as ``<scratch>/<name>.parquet`` and return the folder."""
    from opsframe.sources.tables import SCHEMAS

    def write(**named_rows):
        for name, rows in named_rows.items():
            spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(f"{scratch}/{name}.parquet")
        return scratch
    return write
