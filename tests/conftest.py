import os
from pathlib import Path

import pytest

from stallbook.session import create_session
from tests.support import shops
from tests.support.rows import write_export


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Use a time zone with daylight saving time, which must not affect any result.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.ui.showConsoleProgress": "false",
        # Keep the many small shuffles cheap and their sizes proportional to their row counts.
        "spark.shuffle.compress": "false",
        "spark.shuffle.sort.bypassMergeThreshold": "0",
        "spark.default.parallelism": "8",
        # The data skew tests read per-task row counts from the event log.
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": str(tmp_path_factory.mktemp("events")),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
        "spark.eventLog.excludedPatterns": ",".join(
            f"org.apache.spark.sql.execution.ui.SparkListenerSQL{event}"
            for event in ("ExecutionStart", "AdaptiveExecutionUpdate")
        ),
        "spark.sql.ui.explainMode": "simple",
    }
    session = create_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples() -> Path:
    """The folder that holds the sample exports sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_shop(samples) -> str:
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def large_shop(samples) -> str:
    return str(samples / "sf0.1")


@pytest.fixture(scope="session")
def small_shop(tmp_path_factory) -> str:
    return write_export(tmp_path_factory.mktemp("small"), shops.small())


@pytest.fixture(scope="session")
def odd_shop(tmp_path_factory) -> str:
    return write_export(tmp_path_factory.mktemp("odd"), shops.odd())


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory) -> str:
    return write_export(tmp_path_factory.mktemp("empty"), {})
