import pytest

from tests.support import data_dir


@pytest.fixture(scope="session")
def large_dir():
    return data_dir("sf0.1")
