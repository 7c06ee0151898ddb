import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import made_up_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # These three settings only reduce planning time for the many small test queries.
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        # Use a large UTC offset to expose any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


class DataDirs(dict):
    """Resolves sample dataset paths lazily, so tests that don't use them can run without ``TEST_DATA_DIR``."""

    def __missing__(self, name: str) -> str:
        return str(
            Path(os.environ["TEST_DATA_DIR"])
            / {"small": "sf0.001", "sample": "sf0.01", "large": "sf0.1"}[name]
        )


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory) -> DataDirs:
    """Return the input data directories: the samples, a small edge-case dataset, and one without reviews."""
    return DataDirs(
        awkward=made_up_tables.write(
            tmp_path_factory.mktemp("awkward"), made_up_tables.awkward()
        ),
        empty=made_up_tables.write(
            tmp_path_factory.mktemp("empty"),
            made_up_tables.make_tables_without_reviews(),
        ),
    )


@pytest.fixture
def session_setting(spark):
    """Yield a function that sets a Spark config option for one test. Options are unset, not restored, on teardown."""
    keys = []

    def set_option(key: str, value: str) -> None:
        keys.append(key)
        spark.conf.set(key, value)

    yield set_option
    for key in keys:
        spark.conf.unset(key)
