"""Materialize intermediate results in the cluster's shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from postsieve.sources.folders import TemporaryFolder

_scoped_folders: ContextVar[list[TemporaryFolder]] = ContextVar("made_in_scope")


def _get_app_scratch_root(spark: SparkSession) -> str:
    """Return this application's subfolder of `spark.checkpoint.dir`, setting it up if needed."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir()
    if configured_dir and urlparse(configured_dir).path.rstrip("/") + "/" not in (
        current_dir or ""
    ):
        sc.setCheckpointDir(configured_dir)
    elif not current_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="postsieve-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a folder under `spark.checkpoint.dir` that is deleted when the `scratch_scope` or the application ends."""
    folder = TemporaryFolder(spark, _get_app_scratch_root(spark), prefix)
    _scoped_folders.get([]).append(folder)
    return folder.location


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created in a `with` block on exit, so that long-running jobs don't accumulate them."""
    created_folders: list[TemporaryFolder] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            folder.remove()


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame and truncate its lineage. Intended for narrow rows."""
    _get_app_scratch_root(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_aggregates(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Checkpoint `rows` and compute `aggregates` over all of them in the same pass."""
    observation = Observation()
    observed = rows.observe(
        observation, *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )
    return checkpoint(observed), observation.get


def spill(rows: DataFrame) -> DataFrame:
    """Materialize wide rows (texts, bags of words) as Parquet, which is far more compact than a checkpoint."""
    location = f"{create_scratch_folder(rows.sparkSession, 'spill')}/rows"
    rows.write.parquet(location)
    return rows.sparkSession.read.schema(rows.schema).parquet(location)
