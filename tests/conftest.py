import os
import tempfile

import pytest

from tillstream.session import build_session


def data_dir() -> str:
    """The folder holding sf0.001, sf0.01, sf0.1 and odd, from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tillstream-test-")
    s = build_session("local[4]", 4, extra={"spark.checkpoint.dir": f"{scratch}/checkpoints",
                                            "spark.sql.warehouse.dir": f"{scratch}/warehouse"})
    yield s
    s.stop()


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="tillstream-case-")
