import os
from pathlib import Path

import pytest

from roadpulse.session import build_session
from tests.awkward import generate_edge_case_tables
from tests.builders import write_tables
from tests.settings import with_settings

TEST_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "6g",
    "spark.ui.showConsoleProgress": "false",
    # A large, fractional-hour UTC offset exposes results that depend on the session time zone.
    "spark.sql.session.timeZone": "Asia/Kathmandu",
    # No test runs long enough to benefit from the JVM's optimizing JIT compiler.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
}


@pytest.fixture(scope="session")
def spark():
    with build_session("roadpulse tests", "local[*]", TEST_SETTINGS) as session:
        session.sparkContext.setLogLevel("OFF")
        yield session


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory) -> dict[str, str]:
    """Map each dataset name to its directory of input tables."""
    data_root = Path(os.environ["TEST_DATA_DIR"])
    return {
        "sample": str(data_root / "sf0.001"),
        "large_sample": str(data_root / "sf0.01"),
        "awkward": write_tables(
            tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
        ),
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture
def one_shuffle_partition(spark, monkeypatch):
    """Configure too few shuffle partitions for the input, with size thresholds scaled down for test data."""
    monkeypatch.setattr("roadpulse.session.ROWS_PER_SHUFFLE_TASK", 2000, raising=False)
    settings = {
        "spark.sql.shuffle.partitions": "1",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    }
    with with_settings(
        spark, {**settings, "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k"}
    ):
        yield
