import os
import tempfile

import pytest

from ledgerlens.session import build_session


def data_dir(name: str) -> str:
    """A folder of test tables under TEST_DATA_DIR (which has no default)."""
    base = os.environ.get("TEST_DATA_DIR")
    if not base:
        pytest.fail("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    path = os.path.join(base, name)
    if not os.path.isdir(path):
        pytest.skip(f"no test tables at {path}")
    return path


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", "ledgerlens-tests", shuffle_partitions=4)
    s.sparkContext.setLogLevel("ERROR")
    s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield s
    s.stop()


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")
