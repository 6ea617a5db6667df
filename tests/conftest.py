"""Shared pytest fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from realmscope.sources.schemas import TABLE_SCHEMAS
from tests.awkward import EdgeCaseTables
from tests.building import write_tables
from tests.running import is_independent, run_independent_tests


@pytest.fixture(scope="session")
def spark():
    """Create a local session in a time zone with DST transitions, which must not affect results."""
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Denver",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "8g",
        # The remaining settings only speed up tests. By default every task allocates a page of up
        # to 64 MB, and without its native library Hadoop forks a process for each checksum file.
        "spark.buffer.pageSize": "2m",
        "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
        "spark.sql.streaming.checkpointFileManagerClass": (
            "org.apache.spark.sql.execution.streaming.checkpointing"
            ".FileSystemBasedCheckpointFileManager"
        ),
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.ui.explainMode": "simple",
        # The suite runs thousands of tiny plans, too short-lived to benefit from the C2 JIT.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = (
        SparkSession.builder.master("local[*]").config(map=spark_conf).getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    hadoop = session._jvm.org.apache.hadoop
    local_fs = hadoop.fs.FileSystem.getLocal(session._jsc.hadoopConfiguration())
    local_fs.setWriteChecksum(False)
    local_fs.setVerifyChecksum(False)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    generator = EdgeCaseTables(seed=1)
    tables = {table: getattr(generator, table)() for table in TABLE_SCHEMAS}
    return write_tables(tmp_path_factory.mktemp("awkward"), **tables)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def out_dir(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.fixture(scope="module")
def independent_outcomes(request):
    return run_independent_tests(request)


@pytest.fixture(autouse=True)
def side_by_side(request):
    """Make each independent test report its result from the module's concurrent test run."""
    if is_independent(request.node):
        outcome = request.getfixturevalue("independent_outcomes")[request.node.nodeid]
        request.node.obj = lambda **_: outcome.result()
