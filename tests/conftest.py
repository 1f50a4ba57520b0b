import os
import tempfile

import pytest

from voltspan.session import build_session


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="voltspan-tests-")
    session = build_session(
        master="local[8]", app_name="voltspan-tests", shuffle_partitions=8,
        extra_conf={"spark.checkpoint.dir": work, "spark.sql.session.timeZone": "UTC",
                    "spark.driver.memory": "8g"})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root):
    return os.path.join(data_root, "sf0.001")
