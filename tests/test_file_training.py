"""Tests for incremental training during file ingestion. All emails and relay addresses are synthetic."""

from pathlib import Path

import pytest
from postsieve.jobs.file_training import IncrementalTrainingLoader
from postsieve.jobs.ingest import ingest_folder
from postsieve.sources import store as store_module
from postsieve.sources.store import Store
from postsieve.sources.tables import SCHEMAS, Corpus
from postsieve.streaming.feedback import read_current_term_counts
from tests.brute_force.basics import (
    LogOddsModel,
    Mail,
    InMemoryCorpus,
    parse_csv_records,
)
from tests.brute_force.queries import build_term_count_rows
from tests.compare import assert_same_rows
from tests.test_csv_files import write_landing_files

FIRST_BATCH_FILES = {
    (
        5,
        True,
        True,
    ): 'text,label\n([10.0.0.1])发票的优惠,1\n"([10.0.0.2])会议\n报告",0\n免费,junk\n,0',
    (6, False, False): "中奖",
}
SECOND_BATCH_FILES = {
    (2, True, False): "([10.0.0.1])发票,1\n([10.0.0.1])会议会议,0\n([10.0.0.3])中奖,1",
    (3, True, False): "",
}
EXPECTED_LATEST_LABELS = [("10.0.0.1", 0), ("10.0.0.2", 0), ("10.0.0.3", 1)]


@pytest.fixture
def loader(spark, odd_tables):
    corpus = Corpus(spark, odd_tables)
    return IncrementalTrainingLoader(corpus.lexicon, corpus.stop_list)


@pytest.fixture
def expected(odd_tables):
    """Return the reference model trained on both batches in a single pass."""
    labeled_files = [
        (text, has_header)
        for (_, has_labels, has_header), text in (
            FIRST_BATCH_FILES | SECOND_BATCH_FILES
        ).items()
        if has_labels
    ]
    records = [
        record
        for text, has_header in labeled_files
        for record in parse_csv_records(text, has_header, True)
    ]
    mails = (
        (Mail({"text": text}, InMemoryCorpus(odd_tables)), label)
        for _, text, label, status in records
        if status == "ok"
    )
    return LogOddsModel((mail.terms, label) for mail, label in mails)


def assert_training_results(store, model):
    assert_same_rows(
        read_current_term_counts(store).drop("df"), build_term_count_rows(model)
    )
    assert_same_rows(store.read("reputation"), EXPECTED_LATEST_LABELS)


def test_training_backfills_ingest_only_loads_using_original_word_lists(
    spark, tmp_path, monkeypatch, loader, expected
):
    monkeypatch.setattr(store_module, "FOLDERS_PER_MERGE", 2)
    landing = write_landing_files(tmp_path / "in", FIRST_BATCH_FILES)
    output = str(tmp_path / "out")
    ingest_folder(spark, landing, output, loader)
    ingest_folder(
        spark, write_landing_files(tmp_path / "in", SECOND_BATCH_FILES), output
    )
    empty_lexicon_loader = IncrementalTrainingLoader(
        spark.createDataFrame([], SCHEMAS["lexicon"]), loader.stop_list
    )
    ingest_folder(spark, landing, output, empty_lexicon_loader)
    assert_training_results(Store(spark, output), expected)
    assert ingest_folder(spark, landing, output, loader).version == 3


def test_model_is_empty_without_labeled_mail(spark, tmp_path, loader):
    store = ingest_folder(
        spark,
        write_landing_files(tmp_path / "in", {(1, False, False): "中奖"}),
        str(tmp_path / "out"),
        loader,
    )
    assert (
        read_current_term_counts(store).isEmpty() and store.read("reputation").isEmpty()
    )
