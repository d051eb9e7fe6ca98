"""Test the quality classifier. Low-quality examples are generated by deliberately corrupting prose."""

import random
import zlib
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from postsieve.llm.kernels.network import sigmoid, train_network
from postsieve.llm.kernels.word_vectors import (
    DIMENSIONS,
    NUM_FEATURES,
    SHAPE_SLOTS,
    WORD_SLOTS,
    _slots,
    pool_word_vectors,
)
from postsieve.llm.kernels.words import Words
from postsieve.llm.quality import MAX_WORD_SLOTS, fit_quality_model, learn_word_vectors
from postsieve.llm.queries import quality_scores, read_table
from tests.compare import assert_same_rows, collect_rows, format_schema
from tests.corpora import write_table
from tests.llm.brute_force import split_words
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
)


def generate_labeled_docs(n_rows, seed):
    rng = random.Random(seed)
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", "### "),
        lambda text: f"{text.split()[0]} " * 70,
    ]
    samples = [
        (n % 3 > 0, generate_text(rng, rng.randint(20, 150))) for n in range(n_rows)
    ]
    return [
        (n, text if is_good else rng.choice(corruptions)(text), int(is_good))
        for n, (is_good, text) in enumerate(samples)
    ]


def fit(spark, rows, labels, **kwargs):
    labels = spark.createDataFrame(labels, "doc_id long, quality int")
    return fit_quality_model(documents(spark, rows), labels, **kwargs)


@pytest.fixture(scope="module")
def model(spark):
    rows = generate_labeled_docs(400, seed=1)
    labels = [(doc_id, label) for doc_id, _, label in rows] * 2 + [
        (None, 0),
        (1, None),
        (2, 7),
        (4, 0),
        (10**6, 1),
    ]
    edge_case_rows = [(None, text) for text in EDGE_CASE_TEXTS] + [rows[0][:2]] * 3
    return fit(
        spark,
        [row[:2] for row in rows] + edge_case_rows,
        labels,
        max_training_rows=300,
        steps=400,
    )


def test_classifies_unseen_documents_correctly(spark, model):
    rows = generate_labeled_docs(300, seed=2)
    docs_df = documents(spark, [row[:2] for row in rows])
    good_rows = [row for row in rows if row[2]]
    assert_same_rows(
        model.score(docs_df).drop("score"),
        [(doc_id, label) for doc_id, _, label in rows],
    )
    assert_same_rows(
        model.keep_good(docs_df),
        [(doc_id, text, None, *CONFLICTING_COLUMNS) for doc_id, text, _ in good_rows],
    )


def test_scores_every_row_using_only_its_full_text(spark, model):
    clean_text = generate_text(random.Random(3), 3000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, clean_text),
        (20, clean_text),
        (20, clean_text),
        (21, clean_text + " BUY###" * 150_000),
    ]
    scored_rows = collect_rows(model.score(documents(spark, rows)))
    scores = {doc_id: score for doc_id, score, _ in scored_rows}
    assert len(scored_rows) == len(rows) and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert scores[0] == pytest.approx(scores[1]) and scores[None] == pytest.approx(
        scores[20]
    )
    assert scores[21] < 0.5 < scores[20]


def test_duplicate_rows_do_not_dominate_training_sample(spark):
    rows = generate_labeled_docs(120, seed=6)
    test_rows = generate_labeled_docs(100, seed=7)
    train_rows = [row[:2] for row in rows + rows[:60] * 120]
    labels = [(doc_id, label) for doc_id, _, label in rows]
    model = fit(spark, train_rows, labels, max_training_rows=120, steps=400)
    predicted = dict(
        model.score(documents(spark, [row[:2] for row in test_rows]))
        .drop("score")
        .collect()
    )
    assert (
        np.mean([predicted[doc_id] == label for doc_id, _, label in test_rows]) >= 0.95
    )


def test_words_with_identical_contexts_get_identical_vectors(spark):
    rng = random.Random(4)
    contexts = [(f"l{rng.randrange(50)}", f"r{rng.randrange(50)}") for _ in range(40)]
    texts = [
        f"{left} {word} {right}" for left, right in contexts for word in ("cat", "dog")
    ]
    docs_df = documents(
        spark, enumerate(texts + [f"{right} ran {left}" for left, right in contexts])
    )
    vectors = learn_word_vectors(docs_df)
    cat, dog, ran = pool_word_vectors(pa.array(["cat", "dog", "ran"]), vectors)[
        :, :DIMENSIONS
    ]
    assert cat @ dog == pytest.approx(1) and abs(cat @ ran) < 0.5
    assert (learn_word_vectors(docs_df.repartition(5)) == vectors).all()


def test_temperature_scaling_calibrates_overconfident_network():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(6000, 30))
    true_probs = sigmoid(2 * features[:, 0])
    labels = (rng.random(len(true_probs)) < true_probs).astype(float)
    network = train_network(
        features[:300], labels[:300], n_hidden=32, steps=800, seed=0
    )
    calibrated = network.calibrated(features[300:3000], labels[300:3000])
    errors = [
        np.square(net.probabilities(features[3000:]) - true_probs[3000:]).mean()
        for net in (network, calibrated)
    ]
    assert calibrated.temperature > 1.5 and errors[1] < 0.7 * errors[0]


@pytest.mark.parametrize(
    "labels, score", [([], 0.5), ([(1, 0), (2, 0), (3, 0), (3, 1)], 0.25)]
)
def test_score_is_constant_when_a_class_is_missing(spark, labels, score):
    rows = [(1, "a b"), (2, None), (3, "c")]
    scored_df = fit(spark, rows, labels).score(documents(spark, rows))
    assert_same_rows(scored_df.drop("predicted"), [(n, score) for n in (1, 2, 3)])


def test_empty_input(spark):
    assert fit(spark, [], [(1, 1)]).score(documents(spark, [])).collect() == []


def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path):
    rows = generate_labeled_docs(90, seed=5)
    reports = []
    for flipped in (False, True):
        folder = tmp_path / str(flipped)
        folder.mkdir()
        write_table(
            folder / "documents.parquet", "documents", [row[:2] for row in rows]
        )
        labels = [
            (n, label ^ (flipped and zlib.crc32(b"%d" % n) % 3 == 1))
            for n, _, label in rows
        ]
        write_table(folder / "labels.parquet", "labels", labels)
        reports.append(quality_scores(spark, str(folder)))
    assert_same_rows(reports[0], collect_rows(reports[1]))


def test_held_out_accuracy_on_sample_tables(spark, sample_tables):
    report_df = quality_scores(spark, sample_tables)
    assert (
        format_schema(report_df)
        == "doc_id bigint, held_out boolean, score double, predicted int"
    )
    rows = report_df.join(
        read_table(spark, sample_tables, "labels"), "doc_id"
    ).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in rows
                    if row.held_out and row.quality == label
                ]
            )
            >= 0.9
        )


def slots_of(text, word_slots=WORD_SLOTS):
    """Return the hash slot indices of the text's words and of their word shapes."""
    words = Words(pa.array([text], pa.string()))
    return _slots(words, words.hashes(), word_slots)


@pytest.mark.parametrize("word_slots", [WORD_SLOTS, 1, 1 << 17])
def test_word_vectors_are_normalized_sums_of_context_index_vectors(spark, word_slots):
    texts = [text for _, text, _ in generate_labeled_docs(30, 9)] + EDGE_CASE_TEXTS
    n_slots = word_slots + SHAPE_SLOTS
    rng = np.random.default_rng(7)
    shape = (2, 2, n_slots)
    indices = rng.integers(0, DIMENSIONS, shape, np.uint8)
    signs = rng.choice(np.int8([-1, 1]), shape)
    sums = np.zeros((n_slots, DIMENSIONS))
    for pair in (
        pair
        for text in texts
        for slots in slots_of(text, word_slots)
        for pair in pairwise(slots)
    ):
        for side, entry in np.ndindex(2, 2):
            sums[pair[side], indices[side, entry, pair[1 - side]]] += signs[
                side, entry, pair[1 - side]
            ]
    expected = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1)
    assert np.allclose(
        learn_word_vectors(documents(spark, enumerate(texts)), 7, word_slots), expected
    )


def test_more_word_slots_resolve_hash_collisions(spark):
    rows = [(n, f"{'fine' if n % 2 else 'junk'} " * 30) for n in range(60)]
    labels = [(n, n % 2) for n in range(60)]
    docs_df = documents(spark, rows)
    single_slot_df, many_slots_df = (
        fit(spark, rows, labels, steps=200, word_slots=n).score(docs_df)
        for n in (1, 1 << 16)
    )
    assert np.ptp([score for _, score, _ in collect_rows(single_slot_df)]) < 1e-6
    assert_same_rows(many_slots_df.drop("score"), labels)


@pytest.mark.parametrize("word_slots", [0, -4, 1000, 2 * MAX_WORD_SLOTS])
def test_rejects_invalid_word_slots(spark, word_slots):
    with pytest.raises(ValueError, match="word_slots"):
        learn_word_vectors(documents(spark, []), word_slots=word_slots)


def test_scores_match_reference_pooling_and_forward_pass(spark, model):
    def compute_expected_score(text):
        words = split_words(text)
        features = np.zeros(NUM_FEATURES)
        net = model.network
        if words:
            embeddings = [
                model.vectors.value[slots].astype(float) for slots in slots_of(text)
            ]
            distinct_ratios = [
                len(set(tokens)) / len(words)
                for tokens in (words, pairwise([None, *words]))
            ]
            moments = [
                moment
                for vectors in embeddings
                for moment in (vectors.mean(axis=0), vectors.std(axis=0))
            ]
            features = np.concatenate(
                [*moments, [np.log1p(len(words))], distinct_ratios]
            )
        hidden_weights, hidden_biases, weights, bias = net.parameters
        hidden = np.maximum(
            np.clip((features - net.centre) / net.spread, -8, 8) @ hidden_weights
            + hidden_biases,
            0,
        )
        return (1 / (1 + np.exp(-(hidden @ weights + bias) / net.temperature))).item()

    texts = [text for _, text, _ in generate_labeled_docs(30, 10)] + EDGE_CASE_TEXTS
    actual = [
        row[1]
        for row in sorted(collect_rows(model.score(documents(spark, enumerate(texts)))))
    ]
    assert actual == pytest.approx([*map(compute_expected_score, texts)], abs=1e-3)
