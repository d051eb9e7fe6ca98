"""SparkSession creation, temporary config overrides and concurrent execution of actions."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    # Spark renders every query plan and plan update for the UI, even when the UI is disabled.
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.session.timeZone": "UTC",
    # Clean up unreferenced checkpoints; long-running streams rely on this.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of each column expression takes several JVM calls.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterative fits and streams repeat the same plans, so keep their generated code cached.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    app_name: str = "postsieve", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Set master, memory and `spark.checkpoint.dir` via spark-submit or `settings`."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**_DEFAULT_SPARK_CONF, **(settings or {})})
        .getOrCreate()
    )


@contextmanager
def session_setting(spark: SparkSession, key: str, value: object) -> Iterator[None]:
    """Override one Spark config value for the duration of a `with` block."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, str(value))
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Override several Spark config values for the duration of a `with` block."""
    with ExitStack() as stack:
        for key, value in settings.items():
            stack.enter_context(session_setting(spark, key, value))
        yield


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent actions concurrently so that straggler tasks don't leave the cluster idle. Failures propagate."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def concurrent_output_writers(spark: SparkSession, num_partitions: int):
    """Temporarily let each task write to `num_partitions` output partitions at once instead of sorting by partition."""
    return session_setting(
        spark, "spark.sql.maxConcurrentOutputFileWriters", num_partitions + 1
    )


def fixed_partitioning(spark: SparkSession):
    """Temporarily disable adaptive query execution, under which checkpoints lose their output partitioning."""
    return session_setting(spark, "spark.sql.adaptive.enabled", "false")


def limit_listing_parallelism(spark: SparkSession):
    """Temporarily limit parallel file listing to one task per core instead of one per file."""
    conf_key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    return session_setting(spark, conf_key, spark.sparkContext.defaultParallelism)


def pack_small_files(spark: SparkSession):
    """Temporarily lower the file open cost so that a task can read thousands of small files, versus 32 by default."""
    return session_setting(spark, "spark.sql.files.openCostInBytes", 64 << 10)
