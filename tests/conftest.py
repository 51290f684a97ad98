import pytest
from pyspark.sql import SparkSession

from docketry.run import Run
from docketry.settings import Settings
from tests.odd_rows import EDGE_CASE_ROWS
from tests.random_rows import random_rows
from tests.tables import write_mixed_tables

pytest.register_assert_rewrite("tests.brute_force", "tests.comparing")

# ``tests.measuring`` needs a single uncompressed event log with untruncated paths.
EVENT_LOG_CONF = {
    "spark.eventLog.enabled": True,
    "spark.eventLog.compress": False,
    "spark.eventLog.rolling.enabled": False,
    "spark.sql.maxMetadataStringLength": 300,
    "spark.sql.ui.explainMode": "simple",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local SparkSession. The half-hour UTC offset is deliberate: results must not depend on the time zone."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.driver.memory", "4g")
        .config(
            map=EVENT_LOG_CONF
            | {"spark.eventLog.dir": str(tmp_path_factory.mktemp("events"))}
        )
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir(spark, tmp_path_factory):
    """Write input tables that combine typical, edge-case and random rows."""
    return write_mixed_tables(
        tmp_path_factory.mktemp("mixed"), EDGE_CASE_ROWS, random_rows(seed=1)
    )


@pytest.fixture
def settings(tmp_path):
    """Return default settings with an output directory that persists across job runs within a test."""
    return Settings(output_dir=str(tmp_path / "out put"))


@pytest.fixture
def stored(spark, settings):
    """Return a function that reads a table from ``settings.output_dir``."""
    return lambda table: Run(spark, "", settings, reads=[]).stored(table).read()


@pytest.fixture
def as_if_large(spark):
    """Disable automatic broadcast joins and AQE partition coalescing so small inputs are planned like large ones."""
    options = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in options.items():
        spark.conf.set(name, value)
    yield
    for name in options:
        spark.conf.unset(name)
