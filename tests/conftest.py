from __future__ import annotations

import os
import tempfile

import pytest

from shelfwise.session import build_session


@pytest.fixture(scope="session")
def spark():
    os.environ["TEST_DATA_DIR"]  # required; fails fast when unset
    scratch = tempfile.mkdtemp(prefix="shelfwise-tests-")
    session = build_session("local[4]", shuffle_partitions=8,
                            conf={"spark.checkpoint.dir": f"{scratch}/checkpoints",
                                  "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
