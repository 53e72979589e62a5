import os
import tempfile

import pytest

from paysift.session import local_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    os.environ["PYTHONPATH"] = repo + os.pathsep + os.environ.get("PYTHONPATH", "")
    checkpoints = tempfile.mkdtemp(prefix="paysift-test-")
    session = local_session("paysift-tests", cores="*", shuffle_partitions=8, checkpoint_dir=checkpoints)
    yield session


@pytest.fixture(scope="session")
def root():
    return data_root()
