import os
import tempfile

import pytest

from mailsift.session import build_session


def data_root():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1", returncode=2)
    return root


@pytest.fixture(scope="session")
def tables():
    """Folder of tables per scale: tables('sf0.01'), tables('odd')."""
    root = data_root()
    return lambda name: os.path.join(root, name)


@pytest.fixture(scope="session")
def spark():
    # A zone with daylight-saving gaps, to show that no result depends on the session zone.
    session = build_session(
        app_name="mailsift-tests",
        master="local[4]",
        shuffle_partitions=8,
        extra={"spark.sql.session.timeZone": "America/Los_Angeles", "spark.driver.memory": "6g"},
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="mailsift-test-ckpt-"))
    yield session
    session.stop()
