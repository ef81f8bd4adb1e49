import os
from pathlib import Path

import pytest

from dwellmark.session import build_session
from dwellmark.warehouse import Warehouse

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        # Four cores, with one retry for failed tasks.
        "local[4,2]",
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.buffer.pageSize": "1m",
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.ui.retainedExecutions": "10",
            # Use a time zone with a DST gap in March, which must not affect timezone-naive timestamps.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


def sample_data_dir(scale):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds the sample tables in {scale}/",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@pytest.fixture(scope="session")
def tiny_data():
    return sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def small_data():
    return sample_data_dir("sf0.01")


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path / "warehouse")
