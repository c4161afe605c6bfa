"""Shared fixtures for the Spark session and test data."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Mapping
from contextlib import chdir

import pytest
from pyspark.sql import SparkSession

from reelrank.session import BLOCK_ROWS, BROADCAST_ROWS, TILE_VECTORS, build_session
from tests.odd_tables import odd_tables, make_learnable_tables, write_tables

# Force even tiny tables through the code paths for data that is too large to broadcast or fit in one task.
FORCE_DISTRIBUTED_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
    BROADCAST_ROWS.key: "3",
    TILE_VECTORS.key: "25",
    BLOCK_ROWS.key: "400",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # The tables are tiny, so the optimizing JIT compiler would cost more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
        # Use a large UTC offset to catch results that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    # Start in a temp directory so Python workers cannot import the package, as on a cluster where it is not installed.
    with chdir(tmp_path_factory.mktemp("session")):
        return build_session("reelrank tests", "local[*]", settings)


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[Mapping[str, str]], None]]:
    """Yield a function that overrides session settings for the duration of one test."""
    original_settings: dict[str, str | None] = {}

    def override_settings(settings: Mapping[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in reversed(original_settings.items()):
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(params=["broadcast", "shuffled"])
def either_path(request: pytest.FixtureRequest, configure: Callable) -> None:
    configure(FORCE_DISTRIBUTED_CONF if request.param == "shuffled" else {})


def get_test_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """Return a data directory with enough ratings to train a model."""
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(odd_tables(), tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def planted_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(make_learnable_tables(), tmp_path_factory.mktemp("planted"))


@pytest.fixture(params=["medium_dir", "planted_dir"])
def ratings_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the data directories suitable for model training."""
    return request.getfixturevalue(request.param)
