import os
from pathlib import Path

import pytest

from depotlens import build_session, scratch_scope
from tests import made_up, modes

# Reduce code compilation and memory allocation overhead, which would otherwise dominate thousands of tiny jobs.
TEST_SPARK_CONFIG = {
    **modes.NO_CODEGEN_CONFIG,
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": (
        "-Xms4g -XX:+UseParallelGC -XX:MetaspaceSize=1g -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g"
    ),
    "spark.buffer.pageSize": "1m",
    "spark.default.parallelism": "3",
    "spark.sql.files.maxPartitionNum": "6",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        # This time zone has a DST gap on 2018-11-04 from 00:00 to 00:59, which the synthetic orders exercise.
        "spark.sql.session.timeZone": "America/Sao_Paulo",
    }
    session = build_session("local[*]", settings | TEST_SPARK_CONFIG)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(autouse=True)
def own_scratch(spark):
    with scratch_scope(spark):
        yield


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """A realistic export of a few thousand orders."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def hostile_dir(tmp_path_factory) -> str:
    """A small export of dirty, skewed data: in every key column, one value accounts for a third of the rows."""
    return made_up.write_export(
        tmp_path_factory.mktemp("hostile"), **made_up.generate_dirty_tables()
    )


@pytest.fixture(scope="session")
def worked_dir(tmp_path_factory) -> str:
    """A minimal export whose expected results can be computed by hand."""
    return made_up.write_export(
        tmp_path_factory.mktemp("worked"), **made_up.EXAMPLE_TABLES
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """An export whose tables have no rows."""
    return made_up.write_export(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def as_if_large(spark):
    with modes.paths_for_large_data(spark):
        yield
