"""Shared fixtures for the Spark session and the test data directories."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from tests import awkward_tables
from tests.comparing import get_physical_plan


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Create a session without the project's tuning, since results must not depend on those settings."""
    work_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .config("spark.sql.warehouse.dir", str(work_dir / "warehouse"))
        .config("spark.checkpoint.dir", str(work_dir / "checkpoints"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def settings(spark):
    """Override session settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(overrides: dict[str, object]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def no_broadcasts(settings) -> None:
    """Disable broadcast joins to simulate inputs that are too large to broadcast."""
    settings(
        {"spark.epiloom.broadcastBytes": -1, "spark.sql.autoBroadcastJoinThreshold": -1}
    )


@pytest.fixture
def executed_plans(spark, monkeypatch) -> list[str]:
    """Capture the physical plan of every DataFrame that is collected, checkpointed or written from this point on."""
    plans = []
    actions = [
        (type(spark.range(0)), name)
        for name in ("collect", "count", "isEmpty", "toArrow", "checkpoint")
    ]
    for cls, name in (*actions, (DataFrameWriter, "parquet")):

        def capture_plan(self, *args, action=getattr(cls, name), **kwargs):
            plans.append(
                get_physical_plan(
                    self._df if isinstance(self, DataFrameWriter) else self
                )
            )
            return action(self, *args, **kwargs)

        monkeypatch.setattr(cls, name, capture_plan)
    return plans


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return awkward_tables.write(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return awkward_tables.write(tmp_path_factory.mktemp("empty"), empty=True)


def _sample_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)
