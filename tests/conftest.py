import os
import sys
import tempfile

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding the sf0.001, sf0.01, sf0.1 and odd table folders."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from admitlake.session import build_session
    session = build_session("local[4]", app_name="admitlake-tests", shuffle_partitions=8,
                            extra={"spark.checkpoint.dir": tempfile.mkdtemp(prefix="admitlake-tests-")})
    yield session
    session.stop()
