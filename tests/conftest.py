import os
from pathlib import Path

import pytest

from txnrisk.operators.skew import SLICE_ROWS_SETTING
from txnrisk.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


def _test_data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Return the path to the 10,000-transaction dataset, which has enough fraud cases for training."""
    return str(_test_data_dir() / "sf0.01")


@pytest.fixture(scope="session")
def tiny_data_dir() -> str:
    return str(_test_data_dir() / "sf0.001")


@pytest.fixture
def tiny_slices(spark):
    """Lower the slice size so that any key with more than a few rows is treated as a hot key."""
    spark.conf.set(SLICE_ROWS_SETTING, "7")
    yield
    spark.conf.unset(SLICE_ROWS_SETTING)


@pytest.fixture(params=["whole keys", "sliced keys"])
def any_slicing(request):
    """Run a test on both the default and the hot-key code path."""
    if request.param == "sliced keys":
        request.getfixturevalue("tiny_slices")


@pytest.fixture
def no_broadcasts(spark):
    """Disable automatic broadcast joins so that joins are planned as they would be for large tables."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
