"""Repartition small inputs whose file splits are too few to use all cores."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postsieve.sources.folders import get_input_size_bytes

# Spark's default range of file split sizes.
_MIN_SPLIT_BYTES = 4 << 20
_MAX_SPLIT_BYTES = 128 << 20


def shrink_and_repartition_texts(
    df: DataFrame, shrink: Callable[[Column], Column] = lambda text: text
) -> DataFrame:
    """Apply `shrink` to `text`, then repartition a small input whose few row groups would leave cores idle."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    shrunk = df.withColumn("text", shrink(F.col("text")))
    size_bytes = (
        None if df.isStreaming else get_input_size_bytes(df, max_files=num_cores // 2)
    )
    if size_bytes is None or size_bytes >= num_cores * _MAX_SPLIT_BYTES:
        return shrunk
    if (
        size_bytes >= num_cores * _MIN_SPLIT_BYTES
        and df.select(F.spark_partition_id()).distinct().count() > num_cores / 2
    ):
        return shrunk
    return shrunk.repartition(num_cores)
