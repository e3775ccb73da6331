import os

import pytest

from rotolink.config import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    ckpt = tmp_path_factory.mktemp("checkpoints")
    session = build_session(
        "local[*]",
        app_name="rotolink-tests",
        **{"spark.sql.shuffle.partitions": "8", "spark.checkpoint.dir": str(ckpt)},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]
