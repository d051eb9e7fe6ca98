"""Tests for word discovery at scale: shuffle volume and consistent results across execution strategies."""

import random
from pathlib import Path

import pyarrow as pa
import pytest
from postsieve.operators.joins import Lookup
from postsieve.plans import text
from tests.compare import assert_same_rows, collect_rows
from tests.meters import measure_shuffle_bytes

KNOWN_WORDS = [chr(0x5000 + n) + chr(0x6000 + n) for n in range(200)]
SLANG = "酿走擐專"
MAILS, WORDS_PER_MAIL = 400, 500
MAX_SHUFFLE_BYTES_PER_WORD = 25


@pytest.fixture(scope="module")
def varied_tables(spark, tmp_path_factory):
    """Write a synthetic corpus of random words with few repeated trigrams. Each mail contains SLANG once."""
    data_dir = tmp_path_factory.mktemp("varied")
    rng = random.Random(3)

    def generate_mails(count):
        text_halves = (
            ["".join(rng.choices(KNOWN_WORDS, k=WORDS_PER_MAIL // 2)) for _ in range(2)]
            for _ in range(count)
        )
        rows = [
            (n, 1, SLANG.join(halves), str(n % 2))
            for n, halves in enumerate(text_halves)
        ]
        return spark.createDataFrame(
            rows, "mail_id long, mailbox_id long, text string, label string"
        )

    tables = {
        "train_mail": generate_mails(MAILS),
        "dev_mail": generate_mails(4),
        "test_mail": generate_mails(4).drop("label"),
        "lexicon": spark.createDataFrame(
            [(word, 10) for word in KNOWN_WORDS], "word string, freq long"
        ),
        "stop_list": spark.createDataFrame([KNOWN_WORDS[:1]], "entry string"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def collect_and_assert_shuffle_limit(query, spark, data_dir):
    rows = []
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: rows.extend(query(spark, data_dir).collect())
    )
    assert shuffle_bytes < MAX_SHUFFLE_BYTES_PER_WORD * MAILS * WORDS_PER_MAIL
    return rows


def test_word_discovery_stays_within_shuffle_limit(spark, varied_tables):
    new_words = collect_and_assert_shuffle_limit(
        text.discover_new_words, spark, varied_tables
    )
    assert [(row.word, row.uses) for row in new_words] == [(SLANG, MAILS)]


def test_segment_with_new_words_stays_within_shuffle_limit(spark, varied_tables):
    mails = collect_and_assert_shuffle_limit(
        text.segment_with_new_words, spark, varied_tables
    )
    assert [mail.n_words for mail in mails] == [WORDS_PER_MAIL + 1] * MAILS


def test_segmentation_accuracy_stays_within_shuffle_limit(spark, varied_tables):
    report = collect_and_assert_shuffle_limit(
        text.segmentation_accuracy, spark, varied_tables
    )
    recall = {row.method: row.hidden_recall for row in report}
    assert (recall["plain"], recall["discovered"]) == (0, 1)


def never_broadcast_pairs(monkeypatch):
    monkeypatch.setattr(
        Lookup,
        "is_small",
        property(lambda lookup: "chance" not in lookup.table.columns),
    )


def test_mail_is_not_shuffled_when_pairs_exceed_broadcast_limit(
    spark, varied_tables, monkeypatch
):
    results = []

    def run_discovery():
        results.append(text.discover_new_words(spark, varied_tables).localCheckpoint())

    baseline_shuffle_bytes = measure_shuffle_bytes(spark, run_discovery)
    never_broadcast_pairs(monkeypatch)
    assert (
        measure_shuffle_bytes(spark, run_discovery)
        < baseline_shuffle_bytes + 3 * MAILS * WORDS_PER_MAIL
    )
    assert_same_rows(results[1], collect_rows(results[0]))
