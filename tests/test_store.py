from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from postsieve.sources import store as store_module
from postsieve.sources.scratch import create_scratch_folder, scratch_scope
from postsieve.sources.store import Store
from tests.compare import assert_same_rows


def test_changes_are_visible_only_after_commit(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    store.put("numbers", spark.range(2))
    assert "numbers" not in Store(spark, str(tmp_path))
    store.commit(note="first")
    store.put("numbers", spark.range(5))
    reopened = Store(spark, str(tmp_path))
    assert (reopened.read("numbers").count(), reopened.facts) == (2, {"note": "first"})


def test_store_opens_at_latest_version(spark, tmp_path):
    for version in range(12):
        store = Store(spark, str(tmp_path))
        assert store.version == version
        store.commit()


def test_concurrent_commit_is_rejected(spark, tmp_path):
    first_writer = Store(spark, str(tmp_path))
    second_writer = Store(spark, str(tmp_path))
    first_writer.commit()
    with pytest.raises(FileExistsError):
        second_writer.commit()


def test_upsert_rewrites_only_affected_partitions(spark, tmp_path):
    store = Store(spark, str(tmp_path))

    def increment_counts(ids_df):
        updates_df = ids_df.withColumn("n", F.lit(1).cast("bigint"))
        store.merge(
            "counts",
            updates_df,
            F.col("id") % 2,
            lambda df: df.groupBy("id").agg(F.sum("n").alias("n")),
        )

    increment_counts(spark.range(3))
    odd_partition_paths = store.locations("counts", ["1"])
    increment_counts(spark.range(2, 5, 2))
    assert store.locations("counts", ["1"]) == odd_partition_paths
    assert_same_rows(store.read("counts"), [(0, 1), (1, 1), (2, 2), (4, 1)])


def test_many_small_appends_are_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store_module, "FOLDERS_PER_MERGE", 2)
    store = Store(spark, str(tmp_path))
    for number in range(5):
        store.append("log", spark.range(number, number + 1), F.lit("day"))
    assert len(store.locations("log")) == 2
    assert_same_rows(store.read("log"), [(number,) for number in range(5)])


def test_scratch_uses_checkpoint_dir_and_scope_deletes_only_its_own_folders(spark):
    outer_dir = Path(urlparse(create_scratch_folder(spark, "outer")).path)
    with scratch_scope():
        inner_uri = create_scratch_folder(spark, "inner")
        inner_dir = Path(urlparse(inner_uri).path)
        assert inner_dir.is_dir() and inner_uri.startswith(
            spark.sparkContext.getCheckpointDir()
        )
    assert outer_dir.is_dir() and not inner_dir.exists()
