"""Helpers for staging intermediate tables and salting skewed groups."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postsieve.operators.joins import Lookup
from postsieve.session import session_setting
from postsieve.sources.scratch import create_scratch_folder, scratch_scope, spill
from postsieve.sources.store import Store


def eager_shuffle_cleanup(spark: SparkSession):
    """Return a context manager in which Spark deletes shuffle files after each action instead of waiting for GC."""
    return session_setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    )


def write_to_staging(df: DataFrame) -> DataFrame:
    """Write `df` to the shared scratch folder with zstd compression, and delete its upstream shuffle files."""
    spark = df.sparkSession
    with eager_shuffle_cleanup(spark), session_setting(
        spark, "spark.sql.parquet.compression.codec", "zstd"
    ):
        return spill(df)


def run_stages(
    stages: Sequence[tuple[str, Callable]],
    docs: DataFrame,
    folder: str,
    output: str | None = None,
    dependencies: Sequence[object] = (),
) -> DataFrame:
    """Run the stages in order, passing each stored result to the next, and return the final result.

    A stage is a name and a function of (spark, docs, folder). Each result is committed under its name to the store at
    `output`, which defaults to a scratch folder. A stored stage is skipped if its lineage is unchanged: the same input
    rows, upstream stages and `dependencies` (additional tables and settings). Checking this scans each table once.
    """
    spark = docs.sparkSession
    store = Store(spark, output or create_scratch_folder(spark, "stages"))
    lineage = [
        _fingerprint_table(source) if isinstance(source, DataFrame) else repr(source)
        for source in (docs, *dependencies)
        if output
    ]
    for name, stage_fn in stages:
        lineage = [*lineage, name]
        if store.facts.get(name) != lineage:
            with scratch_scope(), eager_shuffle_cleanup(spark):
                store.put(name, stage_fn(spark, docs, folder))
            store.commit(**{name: lineage})
        docs = store.read(name)
    return docs


def _fingerprint_table(df: DataFrame) -> str:
    """Return a fingerprint of the schema, the row count and an order-independent checksum of the rows."""
    row_hash = F.xxhash64(F.to_json(F.struct("*"), {"ignoreNullFields": "false"})).cast(
        "decimal(28, 0)"
    )
    return f"{df.schema.simpleString()} {tuple(df.agg(F.count('*'), F.sum(row_hash)).first())}"


def find_skewed_groups(
    df: DataFrame, key: str, weight: Column, max_weight: int
) -> Lookup:
    """Return the groups whose total weight exceeds `max_weight`, with the number of salts each needs as `parts`."""
    salt_counts = df.groupBy(key).agg(F.ceil(F.sum(weight) / max_weight).alias("parts"))
    return Lookup.of(salt_counts.filter(F.col("parts") > 1), key)


def with_salt_count(df: DataFrame, skewed_groups: Lookup) -> DataFrame:
    """Add the salt count column `parts`, which is 1 for groups that are not skewed."""
    return (
        skewed_groups.attach(df).fillna(1, ["parts"])
        if skewed_groups.rows
        else df.withColumn("parts", F.lit(1))
    )
