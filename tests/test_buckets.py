"""Check that upserts into a bucketed table rewrite only the changed buckets. All relay names are fake."""

import re
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from postsieve.sources import buckets
from postsieve.sources.buckets import BucketedTable
from postsieve.sources.store import Store
from tests.compare import assert_same_rows

INITIAL_LABELS = {f"relay {n}": n % 2 for n in range(400)}


def upsert(spark, store_dir, labels):
    table = BucketedTable(Store(spark, str(store_dir)), "reputation", "relay", "label")
    table.upsert(
        spark.createDataFrame(labels.items(), "relay string, label int"), "changes"
    )
    table.store.commit()
    return table


def get_bucket_id(table, relay):
    return (
        table.store.spark.createDataFrame([(relay,)], "relay string")
        .select(table.bucket)
        .first()[0]
    )


def test_small_upsert_rewrites_only_changed_buckets(spark, tmp_path):
    store_dir = tmp_path / "it's a store"
    before = upsert(spark, store_dir, INITIAL_LABELS).store
    table = upsert(spark, store_dir, {"relay 1": 0, "relay 2": 0, "new": 1})
    after = table.store
    partitions = before.partitions("reputation")
    rewritten = {
        p
        for p in partitions
        if before.locations("reputation", [p]) != after.locations("reputation", [p])
    }
    assert len(partitions) == 16 and rewritten == {
        get_bucket_id(table, "relay 1"),
        get_bucket_id(table, "new"),
    }
    assert get_bucket_id(table, "relay 2") not in rewritten
    assert_same_rows(
        after.read("reputation"), (INITIAL_LABELS | {"relay 1": 0, "new": 1}).items()
    )
    assert_same_rows(
        after.read("changes"), [("relay 1", 0, 1), ("relay 2", 0, 0), ("new", 1, None)]
    )
    assert_same_rows(before.read("reputation"), INITIAL_LABELS.items())
    assert not [
        entry
        for entry in spark.catalog.listTables()
        if entry.name.startswith("postsieve_")
    ]


def test_upsert_does_not_shuffle_target_table(spark, tmp_path, monkeypatch, capsys):
    upsert(spark, tmp_path, INITIAL_LABELS)
    original_init = DataFrameWriter.__init__

    def init_with_explain(writer, df):
        df.explain()
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", init_with_explain)
    upsert(spark, tmp_path, {"relay 1": 0})
    _, *plans = capsys.readouterr().out.split("== Physical Plan ==")
    assert len(plans) == 2
    for plan in plans:
        _, target_side = re.split(
            r"\n +\+- ", plan.partition("SortMergeJoin")[2], maxsplit=1
        )
        assert (
            plan.count("Exchange") == 1
            and "Bucketed: true" in target_side
            and "Exchange" not in target_side
        )


def test_bucket_count_grows_with_table_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(buckets, "FIRST_BUCKETS", 2)
    monkeypatch.setattr(buckets, "ROWS_PER_BUCKET", 60)
    assert upsert(spark, tmp_path, {"relay 3": 0, "old": 1}).buckets == 2
    assert upsert(spark, tmp_path, INITIAL_LABELS).buckets == 8
    flipped_labels = {relay: 1 - label for relay, label in INITIAL_LABELS.items()}
    table = upsert(spark, tmp_path, flipped_labels)
    assert table.buckets == 8
    assert_same_rows(
        table.store.read("reputation"), (flipped_labels | {"old": 1}).items()
    )


@pytest.mark.parametrize("stored", [{}, {"relay": 1}])
def test_empty_upsert_leaves_table_unchanged(spark, tmp_path, stored):
    upsert(spark, tmp_path, stored)
    assert_same_rows(
        upsert(spark, tmp_path, {}).store.read("reputation"), stored.items()
    )


def test_fetch_reads_only_buckets_of_requested_keys(spark, tmp_path):
    table = upsert(spark, tmp_path, INITIAL_LABELS)
    keys_df = spark.createDataFrame(
        zip(["relay 1"] * 500 + ["relay 2", "unknown", None]), "relay string"
    )
    required_buckets = {
        bucket
        for (bucket,) in keys_df.dropna().select(table.bucket).distinct().collect()
    }
    # Corrupt all other buckets so that reading any of them fails the test.
    for bucket_dir in table.store.locations(
        "reputation", set(table.store.partitions("reputation")) - required_buckets
    ):
        for part_file in Path(bucket_dir).glob("part-*"):
            part_file.write_bytes(b"not Parquet")
    assert_same_rows(table.fetch(keys_df).table, [("relay 1", 1), ("relay 2", 0)])
    assert table.fetch(keys_df.filter("relay IS NULL")).rows == 0


def test_unbucketed_table_raises_instead_of_reading_as_empty(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    labels_df = store.put(
        "reputation",
        spark.createDataFrame(INITIAL_LABELS.items(), "relay string, label int"),
    )
    table = BucketedTable(store, "reputation", "relay", "label")
    with pytest.raises(FileNotFoundError, match="bucketed"):
        table.fetch(labels_df)
    with pytest.raises(ValueError, match="without buckets"):
        table.upsert(labels_df, "changes")
