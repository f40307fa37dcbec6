import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(__file__))


@pytest.fixture(scope="session")
def spark():
    from neogrowth.session import local_session

    session = local_session(cores=4, shuffle_partitions=4, app="neogrowth-tests")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    folder = os.environ.get("TEST_DATA_DIR")
    if not folder:
        raise RuntimeError("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return folder


@pytest.fixture()
def scratch(tmp_path):
    return str(tmp_path)
