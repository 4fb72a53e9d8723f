import os

import pytest

from eventide.session import local_session


def pytest_configure(config):
    config.addinivalue_line("markers", "slow: runs a query over a whole stored table")


@pytest.fixture(scope="session")
def spark():
    return local_session(cores=8, shuffle_partitions=8, app="eventide-tests")


@pytest.fixture(scope="session")
def data_root():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root
