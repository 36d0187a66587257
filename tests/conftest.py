import os
from pathlib import Path

import pytest

from sluiceway.session import local_session
from tests.support import IncrementalLanding


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return local_session(warehouse=str(tmp_path_factory.mktemp("warehouse")))


@pytest.fixture(scope="session")
def data_root():
    """Return the root folder of the sample tables for all scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def landing(spark, tmp_path):
    return IncrementalLanding(spark, tmp_path / "landed")


@pytest.fixture
def out(tmp_path):
    """Return a temporary output path for destination tables."""
    return str(tmp_path / "tables")
