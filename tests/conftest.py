import os

import pytest

from tickwise.session import build_session


def data_dir(scale: str) -> str:
    """A scale folder (``sf0.001``, ``sf0.01``, ``sf0.1`` or ``odd``) under TEST_DATA_DIR."""
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, scale)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    s = build_session("local[8]", app_name="tickwise-tests", shuffle_partitions=8,
                      extra={"spark.driver.memory": "8g"})
    s.sparkContext.setLogLevel("ERROR")
    if not (s.sparkContext.getCheckpointDir() or s.sparkContext.getConf().get("spark.checkpoint.dir", None)):
        s.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield s
