"""Tests for model serving on the mail stream: new releases, rollbacks and replayed messages."""

from pathlib import Path

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer

from postsieve.cli import main
from postsieve.sources.store import Store
from postsieve.sources.tables import Corpus
from postsieve.streaming.serving import compute_accuracy_by_release, start_serving
from tests import corpora
from tests.brute_force import queries as expected
from tests.brute_force.basics import InMemoryCorpus, compute_error_metrics, group_by_key
from tests.compare import assert_same_rows


def release(spark, releases_dir, stage):
    store = Store(spark, releases_dir)
    PipelineModel([stage]).save(store.reserve("model"))
    store.commit()
    return store


def make_all_spam_model():
    return SQLTransformer(statement="SELECT *, 1D AS prediction FROM __THIS__")


def test_running_stream_picks_up_releases_and_rollbacks(
    spark, tmp_path, capsys, odd_tables
):
    reference = InMemoryCorpus(odd_tables)
    releases_dir = str(tmp_path / "releases")
    output_dir = str(tmp_path / "out")
    rows = corpora.odd()["mail_feed"]
    feed_dir = tmp_path / "mail_feed.parquet"
    feed_dir.mkdir()
    main(["release-cascade", odd_tables, releases_dir])
    rows_by_stage = group_by_key(
        (row for row in expected.rule_cascade(reference) if row[1] is not None),
        lambda row: row[2],
    )
    accuracy = {
        stage: compute_error_metrics(
            (label, prediction) for _, label, _, prediction in group
        )[3]
        for stage, group in rows_by_stage
    }
    assert Store(spark, releases_dir).facts["dev_accuracy"] == pytest.approx(accuracy)

    def process_batch(count):
        """Publish the first `count` rows atomically, replaying any already sent, and process them."""
        corpora.write_table(tmp_path / "upload", "mail_feed", rows[:count])
        (tmp_path / "upload").rename(feed_dir / f"{count}.parquet")
        query.processAllAvailable()

    query = start_serving(
        Corpus(spark, str(tmp_path)).stream("mail_feed"),
        releases_dir,
        output_dir,
        every="1 second",
    )
    try:
        process_batch(30)
        release(spark, releases_dir, make_all_spam_model())
        process_batch(60)
        main(["roll-back", releases_dir, "1"])
        process_batch(len(rows))
    finally:
        query.stop()

    release_by_id = {row[0]: idx // 30 + 1 for idx, row in enumerate(rows[:90])}
    expected_rows = [
        (
            message_id,
            release_by_id[message_id],
            *((None, "text", 1) if release_by_id[message_id] == 2 else result),
        )
        for message_id, _, *result in expected.stream_released_verdicts(reference)
    ]
    predictions_df = Store(spark, output_dir).read("messages")
    assert_same_rows(
        predictions_df.select(
            "message_id", "release", "score", "decided_by", "prediction"
        ),
        expected_rows,
    )

    label_by_id = {
        message.message_id: label for message, label, *_ in reference.reports
    }
    expected_metrics = [
        (
            *key,
            len(group),
            *compute_error_metrics(
                (label_by_id[row[0]], row[-1]) for row in group if row[0] in label_by_id
            )[:4],
        )
        for key, group in group_by_key(expected_rows, lambda row: (row[1], row[3]))
    ]
    assert_same_rows(
        compute_accuracy_by_release(
            predictions_df, Corpus(spark, odd_tables).table("user_reports")
        ),
        expected_metrics,
    )
    main(["compare-releases", odd_tables, output_dir])
    assert "contact" in capsys.readouterr().out
