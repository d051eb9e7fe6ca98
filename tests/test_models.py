import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.ml.classification import NaiveBayes
from pyspark.sql import functions as F

from postsieve.functions.chance import DEFAULT_SEED, draw, is_sampled
from postsieve.jobs.training import fit_logistic_with_checkpoints
from postsieve.operators import count_matrix
from postsieve.operators.bags import bag_of_words
from postsieve.operators.ensemble import (
    BaseModels,
    TrainingConfig,
    compute_out_of_fold_margins,
)
from postsieve.operators.features import Vocabulary
from postsieve.operators.joins import BROADCAST_LIMIT_SETTING
from postsieve.operators.log_odds import fit_log_odds
from postsieve.operators.logistic import (
    Descent,
    GradientDescentConfig,
    run_gradient_descent,
    fit_logistic,
    fit_lbfgs,
)
from postsieve.operators.naive_bayes import fit_naive_bayes
from postsieve.operators.scoring import score
from postsieve.operators.segmentation import build_han_segmenter
from postsieve.operators.term_stats import count_terms
from postsieve.operators.tuning import search_step_size
from postsieve.plans import evaluation, models
from postsieve.sources.scratch import spill
from postsieve.sources.tables import Corpus
from tests.brute_force.basics import (
    NaiveBayesModel,
    TfidfVectorizer,
    LogisticModel,
    InMemoryCorpus,
    flag,
    labeled,
)
from tests.compare import assert_same_rows, collect_rows

TRAIN_MAILS = [
    (1, "发票 发票 优惠"),
    (1, "发票 优惠 公司"),
    (0, "会议 公司"),
    (0, "会议 会议 公司"),
    (0, "优惠 报告"),
]


def bags(spark, examples):
    rows = [
        (mail_id, label, words.split())
        for mail_id, (label, words) in enumerate(examples)
    ]
    mails_df = spark.createDataFrame(
        rows, "mail_id long, label int, words array<string>"
    )
    return spill(
        mails_df.select("mail_id", "label", bag_of_words(F.col("words")).alias("bag"))
    )


def dev_accuracy(reference, predict):
    return np.mean([predict(mail) == mail.label for mail in labeled(reference.dev)])


def get_best_text_model_accuracy(reference):
    return max(
        dev_accuracy(reference, lambda mail: reference.verdicts(mail)[model_idx])
        for model_idx in (0, 1)
    )


def get_matching_mail_ids(spark, data_dir, condition):
    return {
        row.mail_id
        for row in Corpus(spark, data_dir).mail("train").filter(condition).collect()
    }


def test_vocabulary_and_scores_match_hand_computed_values(spark):
    stats = count_terms(bags(spark, TRAIN_MAILS))
    common_idf = math.log(5 / 3)
    rare_idf = math.log(5 / 2)
    expected_terms = [
        ("优惠", 0, 3, 3, common_idf),
        ("会议", 1, 3, 2, rare_idf),
        ("公司", 2, 3, 3, common_idf),
        ("发票", 3, 3, 2, rare_idf),
    ]
    assert_same_rows(Vocabulary.fit(stats).terms.table, expected_terms)

    expected = {
        "发票": (70.176165, 0.923155),
        "发票 发票": (70.176165, 2.133992),
        "会议": (-70.176165, -1.498519),
        "优惠": (0.693147, -0.138900),
        "": (-0.405465, -0.287682),
        "天气": (0, -0.287682),
        "天气 明天": (0.405465, -0.287682),
    }
    mails_df = bags(spark, [(None, words) for words in expected])
    scores = sorted(
        collect_rows(
            score(
                mails_df,
                log_odds=fit_log_odds(stats),
                bayes=fit_naive_bayes(stats).linear,
            )
        )
    )
    assert np.array([row[2:] for row in scores]) == pytest.approx(
        np.array(list(expected.values())), abs=1e-6
    )
    assert scores[5][2] == 0


def test_unknown_term_weighting_is_rejected(spark):
    train = bags(spark, TRAIN_MAILS)
    with pytest.raises(ValueError, match="unknown term weighting"):
        Vocabulary.fit(count_terms(train)).tfidf(train, "log")


def test_naive_bayes_matches_spark_ml_estimator(spark):
    train = bags(spark, TRAIN_MAILS)
    stats = count_terms(train)
    vectors_df = Vocabulary.fit(stats).vectorize(train)
    spark_model = NaiveBayes(featuresCol="tfidf", smoothing=1.0).fit(vectors_df)
    model = fit_naive_bayes(stats)
    log_likelihoods = [
        row.log_likelihood
        for row in model.parameters().orderBy("label", "term").collect()
    ]
    assert log_likelihoods == pytest.approx(spark_model.theta.toArray().ravel())
    assert [model.log_prior(0), model.log_prior(1)] == pytest.approx(
        spark_model.pi.toArray()
    )


@pytest.mark.parametrize("fan_in", [32, 3])
def test_gradient_descent_stops_at_expected_weights(spark, monkeypatch, fan_in):
    monkeypatch.setattr(count_matrix, "FAN_IN", fan_in)
    monkeypatch.setattr(count_matrix, "LEAST_TASK_BYTES", 1)
    train = bags(
        spark,
        [(1, "a a c"), (1, "a a a b"), (0, "b b c"), (0, "b c c c"), (0, "a b b")],
    ).repartition(7)
    (result,) = run_gradient_descent(
        train, Vocabulary.fit(count_terms(train)), [Descent.start(np.ones(3), mails=5)]
    )
    assert result.iterations == 11
    assert result.weights == pytest.approx(
        [0.010596392, -0.010588634, -0.007911984], abs=1e-9
    )


def test_logistic_model_is_unchanged_when_vocabulary_exceeds_broadcast_limit(
    spark, configure
):
    train = bags(spark, [*TRAIN_MAILS, (1, ""), (None, "发票")])
    stats = count_terms(train)
    fit_args = (
        train,
        stats,
        Vocabulary.fit(stats),
        GradientDescentConfig(step=0.5, tolerance=0.15),
    )
    expected = collect_rows(score(train, margin=fit_logistic(*fit_args)))
    configure(BROADCAST_LIMIT_SETTING, 100)
    assert not fit_args[2].terms.is_small
    assert_same_rows(score(train, margin=fit_logistic(*fit_args)), expected)


def optimum(train):
    stats = count_terms(train)
    vocabulary = Vocabulary.fit(stats)
    weights, objective = fit_lbfgs(train, stats, vocabulary)
    return vocabulary.table_with(weight=weights).select(
        "term", "weight", F.lit(objective)
    )


def step_search(train):
    return search_step_size(train, train, (0.002, 0.005))


def out_of_fold(train):
    return compute_out_of_fold_margins(train, train, folds=2)[0]


@pytest.mark.parametrize("fit", [optimum, step_search, out_of_fold])
def test_fit_is_unchanged_when_weights_exceed_broadcast_limit(spark, configure, fit):
    train = bags(spark, [*TRAIN_MAILS, *TRAIN_MAILS, (1, "")])
    expected = collect_rows(fit(train))
    configure(BROADCAST_LIMIT_SETTING, 100)
    assert_same_rows(fit(train), expected)


def test_checkpointed_fit_is_unchanged_when_weights_exceed_broadcast_limit(
    spark, tmp_path, configure, odd_tables
):
    corpus = Corpus(spark, odd_tables)
    config = GradientDescentConfig(0.5, max_iterations=3)
    expected = collect_rows(
        fit_logistic_with_checkpoints(corpus, str(tmp_path / "arrays"), config)
    )
    configure(BROADCAST_LIMIT_SETTING, 100)
    assert_same_rows(
        fit_logistic_with_checkpoints(corpus, str(tmp_path / "table"), config), expected
    )


@pytest.mark.parametrize("tables", ["odd_tables", "sample_tables"])
def test_converged_weights_are_near_optimal(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    rows = models.logistic_converged(spark, data_dir).orderBy("term_id").collect()
    reference_model = InMemoryCorpus(data_dir).logistic
    weights = np.array([row.weight for row in rows])
    assert [row.term for row in rows] == list(reference_model.features.ids)
    assert rows[0].objective == pytest.approx(
        reference_model.objective(weights), rel=1e-9
    )
    # The objective is 0.01-strongly convex, so its gradient bounds the optimality gap.
    assert (
        np.sum(reference_model.gradient(weights) ** 2) / (2 * 0.01)
        <= 0.0005 * rows[0].objective
    )


def test_boosted_stack_margins_approach_half_log_odds_per_prediction_pair(
    spark, odd_tables
):
    reference = InMemoryCorpus(odd_tables)
    counts = Counter(
        (*reference.verdicts(mail), mail.label) for mail in labeled(reference.train)
    )
    rows = models.boosted_stack_fit(spark, odd_tables).collect()
    assert {row[:2] for row in rows} == {key[:2] for key in counts}
    for *pair, n_spam, n_ham, margin, prediction in rows:
        assert (n_spam, n_ham) == (counts[(*pair, 1)], counts[(*pair, 0)])
        assert math.tanh(margin) == pytest.approx(
            (n_spam - n_ham) / (n_spam + n_ham), abs=0.03
        )
        assert prediction == (margin > 0)


def test_base_models_train_on_subsample_of_training_sample(spark, odd_tables):
    corpus = Corpus(spark, odd_tables)
    reference = InMemoryCorpus(odd_tables)
    config = TrainingConfig(sample_fraction=0.7, base_fraction=0.5)
    sampled_ids = get_matching_mail_ids(
        spark, odd_tables, is_sampled(F.col("mail_id"), 0.7)
    )
    base_ids = sampled_ids & get_matching_mail_ids(
        spark, odd_tables, is_sampled(F.col("mail_id"), 0.5, purpose="base")
    )
    vectorizer = TfidfVectorizer(
        [m.bag for m in labeled(reference.train) if m.mail_id in sampled_ids]
    )
    examples = [
        (m.bag, m.label) for m in labeled(reference.train) if m.mail_id in base_ids
    ]
    bayes = NaiveBayesModel(examples, vectorizer)
    logistic = LogisticModel(examples, features=vectorizer)

    mails_df = spill(build_han_segmenter(corpus.lexicon).bags(corpus.splits("train")))
    margins_df = BaseModels.fit(config.sample(mails_df), config).apply(mails_df)
    expected = [
        (m.mail_id, bayes.margin(m.bag), logistic.margin(m.bag))
        for m in reference.train
    ]
    assert_same_rows(
        margins_df.select("mail_id", "bayes_margin", "logistic_margin"), expected
    )


def test_sampled_stack_trains_meta_model_on_all_mail_and_base_models_on_half(
    spark, odd_tables
):
    reference = InMemoryCorpus(odd_tables)
    result_df = models.sampled_stacked_job(spark, odd_tables)
    train = labeled(reference.train)
    rows = {(row.split, row.mail_id): row for row in result_df.collect()}
    base_mails = [mail for mail in train if rows["train", mail.mail_id].in_base]
    assert abs(len(base_mails) - len(train) / 2) <= 2.5 * math.sqrt(len(train))
    examples = [(mail.bag, mail.label) for mail in base_mails]
    base_models = NaiveBayesModel(examples, reference.features), LogisticModel(
        examples, features=reference.features
    )
    expected = [
        (
            s,
            m.mail_id,
            m.label,
            m in base_mails,
            *(model.margin(m.bag) for model in base_models),
        )
        for s, m in reference.splits
    ]
    assert_same_rows(result_df.drop("prediction"), expected)

    def get_base_predictions(row):
        return row.bayes_margin > 0, row.logistic_margin > 0

    counts = Counter(
        (get_base_predictions(rows["train", mail.mail_id]), mail.label)
        for mail in train
    )
    assert all(
        counts[get_base_predictions(row), row.prediction]
        >= counts[get_base_predictions(row), 1 - row.prediction]
        for row in rows.values()
    )


def test_out_of_fold_margins_use_models_trained_on_other_folds(spark, odd_tables):
    corpus = Corpus(spark, odd_tables)
    reference = InMemoryCorpus(odd_tables)
    train = spill(
        build_han_segmenter(corpus.lexicon).bags(
            corpus.labeled("train").drop("mailbox_id")
        )
    )
    fold_by_id = dict(
        train.select(
            "mail_id", F.pmod(draw(F.col("mail_id"), DEFAULT_SEED, "fold"), F.lit(5))
        ).collect()
    )
    expected = []
    for fold in range(5):
        train_examples = [
            (m.bag, m.label)
            for m in labeled(reference.train)
            if fold_by_id[m.mail_id] != fold
        ]
        bayes, logistic = NaiveBayesModel(train_examples), LogisticModel(train_examples)
        held_out = (
            m for m in labeled(reference.train) if fold_by_id[m.mail_id] == fold
        )
        expected += [
            (m.mail_id, m.label, bayes.margin(m.bag), logistic.margin(m.bag))
            for m in held_out
        ]
    assert_same_rows(compute_out_of_fold_margins(train, train)[0], expected)


def test_out_of_fold_stack_accuracy_is_comparable_to_base_models(spark, sample_tables):
    reference = InMemoryCorpus(sample_tables)
    result_df = models.out_of_fold_stack(spark, sample_tables)
    assert_same_rows(
        result_df.drop("prediction"),
        [(mail.mail_id, *reference.margins(mail)) for mail in reference.dev],
    )
    predictions = dict(result_df.select("mail_id", "prediction").collect())
    assert (
        dev_accuracy(reference, lambda mail: predictions[mail.mail_id])
        >= get_best_text_model_accuracy(reference) - 0.02
    )


def test_stack_with_rules_accuracy_is_comparable_to_text_models(spark, sample_tables):
    reference = InMemoryCorpus(sample_tables)
    result_df = models.stack_with_rules(spark, sample_tables)
    expected_inputs = [
        (
            mail.mail_id,
            *reference.verdicts(mail),
            flag(mail.text),
            reference.trust(mail),
        )
        for mail in reference.dev
    ]
    assert_same_rows(result_df.drop("prediction"), expected_inputs)
    predictions = dict(result_df.select("mail_id", "prediction").collect())
    assert (
        dev_accuracy(reference, lambda mail: predictions[mail.mail_id])
        >= get_best_text_model_accuracy(reference) - 0.01
    )


def test_hashed_naive_bayes_keeps_rare_buckets_and_smooths_over_all_buckets(
    spark, odd_tables
):
    def hash_terms(mail):
        return Counter(zlib.crc32(word.encode()) % 262_144 for word in mail.words)

    reference = InMemoryCorpus(odd_tables)
    examples = [(hash_terms(mail), mail.label) for mail in labeled(reference.train)]
    model = NaiveBayesModel(
        examples, TfidfVectorizer([bag for bag, _ in examples], min_count=1)
    )
    model.totals = [sums.total() + 262_144 for sums in model.sums]
    assert any(
        model.features.cf[bucket] == 1
        for mail in reference.dev
        for bucket in hash_terms(mail)
    )
    margins_df = models.hashed_naive_bayes(spark, odd_tables).drop("prediction")
    assert_same_rows(
        margins_df,
        [(mail.mail_id, model.margin(hash_terms(mail))) for mail in reference.dev],
    )


def test_hashed_naive_bayes_accuracy_is_comparable_to_vocabulary_model(
    spark, sample_tables
):
    reference = InMemoryCorpus(sample_tables)
    rows = {
        row.mail_id: row
        for row in models.hashed_naive_bayes(spark, sample_tables).collect()
    }
    assert len(rows) == len(reference.dev) and all(
        math.isfinite(row.margin) for row in rows.values()
    )
    assert len({(*m.words, rows[m.mail_id].margin) for m in reference.dev}) == len(
        {tuple(m.words) for m in reference.dev}
    )
    baseline_accuracy = dev_accuracy(
        reference, lambda mail: reference.verdicts(mail)[0]
    )
    assert (
        dev_accuracy(reference, lambda mail: rows[mail.mail_id].prediction)
        >= baseline_accuracy - 0.05
    )


def test_each_learning_curve_point_trains_only_on_its_sample(spark, odd_tables):
    reference = InMemoryCorpus(odd_tables)
    expected = []
    for percent in (1, 10, 50, 100):
        sampled_ids = get_matching_mail_ids(
            spark, odd_tables, is_sampled(F.col("mail_id"), percent / 100)
        )
        model = NaiveBayesModel(
            [
                (m.bag, m.label)
                for m in labeled(reference.train)
                if m.mail_id in sampled_ids
            ]
        )
        accuracy = (
            dev_accuracy(reference, lambda mail: model.margin(mail.bag) > 0)
            if all(model.mails)
            else None
        )
        expected.append(
            (
                percent,
                sum(model.mails),
                len(model.features.ids),
                len(labeled(reference.dev)),
                accuracy,
            )
        )
    assert expected[-1][1] == len(labeled(reference.train))
    assert_same_rows(evaluation.sample_size_curve(spark, odd_tables), expected)


@pytest.mark.parametrize(
    "name",
    [
        "logistic_converged",
        "hashed_naive_bayes",
        "stack_with_rules",
        "out_of_fold_stack",
    ],
)
def test_nearly_empty_tables_return_no_rows(spark, bare_tables, name):
    assert getattr(models, name)(spark, bare_tables).collect() == []
