import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))

from lendlake.session import local_session


@pytest.fixture(scope="session")
def spark():
    s = local_session("lendlake-tests", partitions=8)
    s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="lendlake-test-ckpt-"))
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def warehouse(spark):
    path = tempfile.mkdtemp(prefix="lendlake-test-wh-")
    spark.conf.set("spark.lendlake.warehouse", path)
    return path
