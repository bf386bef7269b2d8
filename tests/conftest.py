import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from cuadra import Extracts, Store, build_session
from tests.building import write_extracts


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # Query planning dominates test time, so using only the C1 JIT compiler is fastest.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
    }
    # Retry failed tasks, as a cluster would.
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("scratch")))
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample extracts at each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def extracts(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> Callable:
    """Return a factory that writes extracts to a new directory; omitted tables are empty."""

    def make_extracts(**tables: list[dict]) -> Extracts:
        return Extracts(
            spark, write_extracts(tmp_path_factory.mktemp("extracts"), **tables)
        )

    return make_extracts


@pytest.fixture
def target(spark: SparkSession, tmp_path: Path) -> Store:
    return Store(spark, str(tmp_path / "target"))


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable]:
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def override_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture
def large_tables(configure: Callable) -> None:
    """Disable automatic broadcast joins and partition coalescing to get cluster-scale plans."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
