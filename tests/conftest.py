import tempfile

import pytest

from orderlake.session import build_session, new_run_dir


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="orderlake-tests", shuffle_partitions=8)
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="orderlake-tests-"))
    yield session
    session.stop()


@pytest.fixture()
def scratch(spark):
    """A new folder under the session's shared folder."""
    return new_run_dir(spark, "test")
