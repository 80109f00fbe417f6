import os
import tempfile

import pytest

from tracelake.session import build_session, use_checkpoint_dir_if_unset


def data_dir(sf: str) -> str:
    """Folder of one scale of the test tables (from TEST_DATA_DIR)."""
    root = os.environ["TEST_DATA_DIR"]
    return f"{root.rstrip('/')}/{sf}"


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "tracelake-tests",
                            {"spark.sql.shuffle.partitions": "8",
                             "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    use_checkpoint_dir_if_unset(session, tempfile.mkdtemp(prefix="tracelake-ck-"))
    yield session
    session.stop()


@pytest.fixture
def tmp_dir():
    return tempfile.mkdtemp(prefix="tracelake-test-")
