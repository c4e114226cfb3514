import os
import tempfile

import pytest

from wagegrid.session import build_session


def data_dir(scale: str = "sf0.01") -> str:
    """The test tables of one scale; the parent folder comes from
    TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=8, app_name="wagegrid-tests")
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="wagegrid-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def root():
    return data_dir("sf0.01")
