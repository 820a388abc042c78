import os
import tempfile
import time

import pytest

os.environ.setdefault("TZ", "UTC")
time.tzset()


def data_dir() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    from flightlake.session import build_session

    scratch = tempfile.mkdtemp(prefix="flightlake-test-")
    session = build_session(
        "local[4]", 4, "flightlake-tests", extra={"spark.checkpoint.dir": f"{scratch}/checkpoints"}
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_small() -> str:
    return f"{data_dir()}/sf0.001"


@pytest.fixture(scope="session")
def sf_mid() -> str:
    return f"{data_dir()}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return f"{data_dir()}/odd"
