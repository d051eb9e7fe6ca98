import os
from contextlib import ExitStack

import pytest
from pyspark.sql import SparkSession

from postsieve.operators.joins import BROADCAST_LIMIT_SETTING
from postsieve.session import session_setting
from tests import corpora

# The suite runs thousands of tiny jobs, so reduce the overhead of compilation, buffers and checksum files.
TEST_SPARK_CONFIG = {
    "spark.driver.extraJavaOptions": (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m -XX:+UseParallelGC -Xmn192m"
    ),
    "spark.default.parallelism": "2",
    "spark.buffer.pageSize": "1m",
    "spark.broadcast.blockSize": "256k",
    "spark.shuffle.sort.bypassMergeThreshold": "1",
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.python.unix.domain.socket.enabled": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.ui.retainedExecutions": "20",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "2g")
        .config(map=TEST_SPARK_CONFIG)
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # This time zone has a half-hour UTC offset and a DST transition within the test data's date range.
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Override session settings for the duration of the test."""
    with ExitStack() as stack:
        yield lambda key, value: stack.enter_context(session_setting(spark, key, value))


@pytest.fixture
def as_if_large(configure):
    """Force the large-data code paths by disabling almost all broadcasts and shuffle partition coalescing."""
    configure(BROADCAST_LIMIT_SETTING, 200)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture(scope="session")
def sample_tables():
    data_dir = os.environ.get("TEST_DATA_DIR") or pytest.fail(
        "set TEST_DATA_DIR to the folder that holds sf0.01", False
    )
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory):
    return corpora.write_tables(tmp_path_factory.mktemp("odd"), corpora.odd())


@pytest.fixture(scope="session")
def bare_tables(tmp_path_factory):
    return corpora.write_tables(tmp_path_factory.mktemp("bare"), corpora.bare())
