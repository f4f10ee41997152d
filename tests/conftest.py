"""Shared Spark session, lake and table fixtures."""

import os
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from lakeferry import Lake
from lakeferry.operators.joins import BROADCAST_SETTING
from lakeferry.operators.sliced_window import MIN_SLICE_ROWS_CONF
from lakeferry.session import build_session, changed_settings
from lakeferry.sources.dataset import Dataset
from tests.support import build_rows, get_query_plan


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    settings = {
        # Retry failed tasks, as a cluster would.
        "spark.master": "local[*,2]",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.shuffle.partitions": "8",
        # Results must not depend on the time zone, so run in one with daylight saving time.
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("tests", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the folder containing the retailer's tables at several scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def make(spark):
    """Return a factory that builds a DataFrame from a DDL schema string and tuples."""
    return partial(build_rows, spark)


@pytest.fixture
def lake(spark) -> Lake:
    return Lake.temporary(spark)


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Capture the query plan of each table write during a test, in order."""
    plans, original_save = [], Dataset._saved

    def record_plan_and_save(dataset, df):
        plans.append(get_query_plan(df))
        return original_save(dataset, df)

    monkeypatch.setattr(Dataset, "_saved", record_plan_and_save)
    return plans


@pytest.fixture
def at_scale(spark) -> Iterator[None]:
    """Force large-data code paths on small inputs: disable size-based broadcasts and slice keys."""
    with changed_settings(spark, {BROADCAST_SETTING: -1, MIN_SLICE_ROWS_CONF: 1}):
        yield


@pytest.fixture(params=["small", "large"])
def any_scale(request) -> None:
    """Run a test once with default settings and once with ``at_scale``."""
    if request.param == "large":
        request.getfixturevalue("at_scale")
