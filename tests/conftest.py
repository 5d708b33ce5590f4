import os

import pytest

from failcast import get_session


@pytest.fixture(scope="session")
def spark():
    return get_session(master="local[*]", shuffle_partitions=8)


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]
