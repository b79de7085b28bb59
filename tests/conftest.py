import os
import sys
import tempfile

import pytest

from unitledger.session import build_session

sys.path.insert(0, os.path.dirname(__file__))

DATA_DIR = os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[4]",
        app_name="unitledger-tests",
        **{"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "8g"},
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="unitledger-ck-"))
    yield session


@pytest.fixture(scope="session")
def small_folder():
    return os.path.join(DATA_DIR, "sf0.001")


@pytest.fixture(scope="session")
def odd_folder():
    return os.path.join(DATA_DIR, "odd")


@pytest.fixture()
def scratch(tmp_path):
    return str(tmp_path)
