import os
import tempfile

import pytest

from mapweave.session import get_spark


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="mapweave-test-")
    s = get_spark("mapweave-tests", master="local[4]", shuffle_partitions=4,
                  extra={"spark.driver.memory": "4g",
                         "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse")})
    if s.sparkContext.getCheckpointDir() is None:
        s.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="mapweave-run-")
