"""Tests for job outputs, rerun behavior and recovery after interruption."""

import csv
import random
from itertools import product
from pathlib import Path

import pytest

from postsieve.cli import main
from postsieve.jobs.report_labels import apply_reports, read_labeled_messages
from postsieve.jobs.training import fit_logistic_with_checkpoints
from postsieve.jobs.updates import read_reputation_with_outcomes
from postsieve.operators.evaluation import CoverageError, validate_prediction_coverage
from postsieve.operators.logistic import Descent, GradientDescentConfig
from postsieve.sources.audits import read_audit, write_audit
from postsieve.sources.store import Store
from postsieve.sources.tables import SCHEMAS, Corpus
from tests import corpora
from tests.brute_force import queries as expected
from tests.brute_force.basics import (
    LogOddsModel,
    InMemoryCorpus,
    compute_error_metrics,
    group_by_key,
    labeled,
)
from tests.compare import assert_same_rows, collect_rows


def run(*args):
    main([str(arg) for arg in args])


def read_answer_files(store):
    return [
        part.read_text()
        for part in sorted(Path(*store.locations("answers")).glob("part-*"))
    ]


def stop(*args, **facts):
    raise InterruptedError


def test_end_to_end_from_csv_import_to_answer_file(spark, tmp_path, odd_tables):
    tables = InMemoryCorpus(odd_tables)
    folder = tmp_path / "tables"
    folder.mkdir()
    for name in ("lexicon", "stop_list"):
        corpora.write_table(folder / f"{name}.parquet", name, corpora.odd()[name])
    for split, options in (
        ("train", []),
        ("dev", []),
        ("test", ["--header", "--unlabeled"]),
    ):
        with open(tmp_path / f"{split}.csv", "w", encoding="utf-8", newline="") as file:
            rows = [(mail.text, mail.label) for mail in getattr(tables, split)]
            csv.writer(file).writerows([("text", "note")] * bool(options) + rows)
        run(
            "import-csv",
            tmp_path / f"{split}.csv",
            folder / f"{split}_mail.parquet",
            *options,
        )

    run("log-odds", folder, tmp_path / "out", "--single-file")
    store = Store(spark, str(tmp_path / "out"))
    assert read_answer_files(store) == [
        "".join(
            f"{prediction}\n" for _, prediction in expected.write_predictions(tables)
        )
    ]
    assert store.facts["training"]["left_out"] == len(tables.train) - len(
        labeled(tables.train)
    )
    for split, metrics in zip(("train", "dev"), store.facts["accuracy"], strict=True):
        expected_metrics = compute_error_metrics(
            (m.label, tables.log_odds.judge(m.terms)[1])
            for m in labeled(getattr(tables, split))
        )
        assert tuple(metrics.values()) == pytest.approx(
            ("log_odds", split, *expected_metrics)
        )
    assert read_audit(store).count() == len(list(expected.log_odds_audit(tables)))


@pytest.mark.parametrize("command", ["logistic", "stacked"])
def test_tfidf_jobs_publish_expected_metrics_and_predictions(
    spark, tmp_path, odd_tables, command
):
    tables = InMemoryCorpus(odd_tables)
    majority_labels = expected.compute_majority_labels(tables)
    models = {
        "naive_bayes": lambda mail: tables.verdicts(mail)[0],
        "logistic": lambda mail: tables.verdicts(mail)[1],
        "stack": lambda mail: majority_labels[tables.verdicts(mail)],
    }
    model_names = list(models) if command == "stacked" else ["logistic"]
    run(command, odd_tables, tmp_path)

    store = Store(spark, str(tmp_path))
    for (name, split), metrics in zip(
        product(model_names, ("train", "dev")), store.facts["accuracy"], strict=True
    ):
        expected_metrics = compute_error_metrics(
            (mail.label, models[name](mail)) for mail in labeled(getattr(tables, split))
        )
        assert tuple(metrics.values()) == pytest.approx(
            (name, split, *expected_metrics)
        )
    num_labeled = len(labeled(tables.train))
    assert store.facts["training"] == {
        "labeled": num_labeled,
        "left_out": len(tables.train) - num_labeled,
    }
    assert "".join(read_answer_files(store)) == "".join(
        f"{models[model_names[-1]](mail)}\n" for mail in tables.test
    )


def test_backtest_reports_daily_errors_for_retrained_and_frozen_models(
    spark, tmp_path, odd_tables
):
    run("backtest-retraining", odd_tables, tmp_path)
    expected_rows = []
    for day, rows in group_by_key(
        expected.daily_retrain_backtest(InMemoryCorpus(odd_tables)), lambda row: row[1]
    ):
        for name, prediction_index in (("retrained", 4), ("frozen", 5)):
            num_mails, false_positives, false_negatives, accuracy, *_ = (
                compute_error_metrics(
                    (row[6], row[prediction_index])
                    for row in rows
                    if row[6] is not None
                )
            )
            expected_rows.append(
                (day, name, num_mails, accuracy, false_positives, false_negatives)
            )
    assert_same_rows(Store(spark, str(tmp_path)).read("daily"), expected_rows)


def test_rerun_overwrites_answers_and_audits(spark, tmp_path, odd_tables, bare_tables):
    for tables in (odd_tables, bare_tables):
        run("log-odds", tables, tmp_path)
    store = Store(spark, str(tmp_path))
    assert "".join(read_answer_files(store)) == ""
    assert_same_rows(
        read_audit(store), expected.log_odds_audit(InMemoryCorpus(bare_tables))
    )


def test_write_audit_preserves_other_splits(spark, tmp_path):
    schema = "split string, mail_id long, text string, label int, prediction int, score double"
    for row in (("dev", 1, "a", 0, 1, 5.0), ("train", 1, None, 1, 0, -0.1)):
        scored_df = spark.createDataFrame([row], schema)
        store = Store(spark, str(tmp_path))
        write_audit(store, scored_df, [row[0]])
        store.commit()
    expected_rows = [
        ("dev", "false_positive", "a"),
        ("train", "false_negative", None),
        ("train", "close_call", None),
    ]
    assert_same_rows(read_audit(store).select("split", "kind", "text"), expected_rows)


@pytest.mark.parametrize(
    "rows",
    [[(1, 0)], [(1, 0), (2, 1), (2, 1)], [(1, 0), (2, None)], [(1, 0), (3, 1)]],
    ids=["lost", "twice", "null", "stray"],
)
def test_coverage_check_requires_exactly_one_prediction_per_mail(spark, rows):
    mail_df = spark.range(1, 3).toDF("mail_id")
    predictions_df = spark.createDataFrame(rows, "mail_id long, prediction int")
    with pytest.raises(CoverageError):
        validate_prediction_coverage(
            mail_df, predictions_df, ["mail_id"], ["prediction"]
        )


def test_featurize_keeps_mail_without_words_as_zero_vectors(
    spark, tmp_path, odd_tables
):
    run("featurize", odd_tables, tmp_path)
    store = Store(spark, str(tmp_path))
    tables = InMemoryCorpus(odd_tables)
    rows = {(row.split, row.mail_id): row for row in store.read("features").collect()}
    assert len(rows) == len(tables.splits)
    for split, mail in tables.splits:
        row = rows[split, mail.mail_id]
        assert (row.words, row.counts.toArray().tolist()) == (
            mail.words,
            [mail.bag[t] for t in tables.features.ids],
        )
    assert_same_rows(store.read("vocabulary"), expected.build_vocabulary(tables))


def test_interrupted_fit_resumes_from_last_checkpoint(
    spark, tmp_path, monkeypatch, odd_tables
):
    corpus = Corpus(spark, odd_tables)
    config = GradientDescentConfig(0.5, max_iterations=5)
    original_advance = Descent.advance
    attempted_iterations = []
    uninterrupted_rows = collect_rows(
        fit_logistic_with_checkpoints(corpus, str(tmp_path / "whole"), config)
    )

    def advance_and_interrupt_once(descent, sums):
        attempted_iterations.append(descent.iterations + 1)
        return (
            stop()
            if attempted_iterations == [1, 2, 3]
            else original_advance(descent, sums)
        )

    monkeypatch.setattr(Descent, "advance", advance_and_interrupt_once)
    with pytest.raises(InterruptedError):
        fit_logistic_with_checkpoints(
            corpus, str(tmp_path / "stopped"), config, save_every_seconds=0
        )
    assert_same_rows(
        fit_logistic_with_checkpoints(corpus, str(tmp_path / "stopped"), config),
        uninterrupted_rows,
    )
    assert attempted_iterations == [1, 2, 3, 3, 4, 5]
    with pytest.raises(ValueError, match="other settings"):
        fit_logistic_with_checkpoints(corpus, str(tmp_path / "stopped"))


@pytest.mark.parametrize(
    "command, table", [("add-counts", "term_counts"), ("add-reputation", "reputation")]
)
def test_updates_are_atomic_and_idempotent(
    spark, tmp_path, monkeypatch, odd_tables, command, table
):
    def run_update(collection):
        word_list_args = [odd_tables] if command == "add-counts" else []
        run(
            command,
            f"{odd_tables}/{collection}.parquet",
            collection,
            *word_list_args,
            tmp_path,
        )

    def read_target_table():
        store = Store(spark, str(tmp_path))
        return (
            read_reputation_with_outcomes(store)
            if table == "reputation"
            else store.read(table).drop("df")
        )

    run_update("train_mail")
    rows_before = collect_rows(read_target_table())
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Store, "commit", stop)
        run_update("raw_mail")
    assert_same_rows(read_target_table(), rows_before)

    for collection in ("raw_mail", "raw_mail", "train_mail"):
        run_update(collection)
    tables = InMemoryCorpus(odd_tables)
    term_counts = expected.build_term_count_rows(
        LogOddsModel(
            (mail.terms, mail.label) for mail in labeled(tables.train + tables.raw)
        )
    )
    expected_by_table = {
        "term_counts": [row[:3] for row in term_counts],
        "reputation": expected.ip_reputation_upsert(tables),
    }
    assert_same_rows(read_target_table(), expected_by_table[table])


def test_apply_reports_handles_overlapping_batches_and_late_arriving_messages(
    spark, tmp_path, odd_tables
):
    reports = corpora.odd()["user_reports"]
    feed_df = Corpus(spark, odd_tables).table("mail_feed")
    random.Random(2).shuffle(reports)
    for batch, messages_df in (
        (reports[:80], feed_df.filter("message_id < 500")),
        (reports[50:], feed_df),
        (reports[50:], feed_df),
    ):
        apply_reports(
            Store(spark, str(tmp_path)),
            spark.createDataFrame(batch, SCHEMAS["user_reports"]),
            messages_df,
        )

    store = Store(spark, str(tmp_path))
    tables = InMemoryCorpus(odd_tables)
    assert_same_rows(read_labeled_messages(store), expected.merge_report_labels(tables))
    bad_label_reports = {report for report in reports if report[3] not in ("0", "1")}
    assert_same_rows(store.read("bad_labels"), bad_label_reports)
    unmatched_df = store.read("unmatched").select(
        *corpora.TABLE_COLUMNS["user_reports"]
    )
    null_key_reports = {
        report for report in reports if report[1] is None
    } - bad_label_reports
    assert_same_rows(store.read("unaddressed"), null_key_reports)
    assert_same_rows(
        unmatched_df,
        {report for report in reports if report[1] not in tables.feed}
        - bad_label_reports
        - null_key_reports,
    )


def test_published_lexicon_can_be_used_by_downstream_job(spark, tmp_path, odd_tables):
    run("adapt-lexicon", odd_tables, tmp_path / "adapted")
    run(
        "extend-lexicon",
        odd_tables,
        tmp_path / "extended",
        "--lexicon",
        tmp_path / "adapted",
    )
    adapted_words = [
        (word, freq)
        for word, _, freq in expected.lexicon_reestimate(InMemoryCorpus(odd_tables))
    ]
    new_words = collect_rows(
        Store(spark, str(tmp_path / "extended"))
        .read("new_words")
        .select("word", "freq")
    )
    assert_same_rows(
        Corpus(spark, odd_tables, lexicon_path=str(tmp_path / "extended")).lexicon,
        adapted_words + new_words,
    )


def test_cli_publishes_query_result(spark, tmp_path, odd_tables):
    run("query", "rules.contact_flag", odd_tables, tmp_path)
    assert_same_rows(
        Store(spark, str(tmp_path)).read("contact_flag"),
        expected.contact_flag(InMemoryCorpus(odd_tables)),
    )
