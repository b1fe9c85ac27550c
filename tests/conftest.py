import os
import sys
import tempfile

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
sys.path.insert(0, ROOT)
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def spark():
    from flowscope.session import build_session
    scratch = tempfile.mkdtemp(prefix="flowscope-tests-")
    session = build_session("local[4]", shuffle_partitions=4,
                            extra={"spark.checkpoint.dir": os.path.join(scratch, "ckpt")})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables_dir():
    return os.environ["TEST_DATA_DIR"]
