import os
from pathlib import Path

import pytest

from ledgerwake.session import session_builder
from ledgerwake.sources.warehouse import Warehouse
from tests.made_up import write_edge_case_export, write_export

LOCAL_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.shuffle.partitions": "8",
    # A zone with daylight saving time exposes conversions that depend on the session time zone.
    "spark.sql.session.timeZone": "America/New_York",
    # Reduce planning and compilation overhead, which dominates across thousands of tiny jobs.
    "spark.sql.codegen.cache.maxEntries": "10000",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.driver.memory": "6g",
    "spark.driver.extraJavaOptions": (
        "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m "
        "-XX:MetaspaceSize=512m -Xms3g"
    ),
}


@pytest.fixture(scope="session")
def spark():
    session = (
        session_builder("tests")
        .master("local[*]")
        .config(map=LOCAL_SETTINGS)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("FATAL")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to a realistic export of about ten thousand events."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the exports sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Write a small export of edge cases: ties, boundary timestamps and malformed values."""
    return write_edge_case_export(tmp_path_factory.mktemp("awkward"), seed=1)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Write an export whose tables are empty."""
    return write_export(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session settings for the duration of one test."""
    original_conf = {}

    def override_conf(overrides: dict) -> None:
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)
