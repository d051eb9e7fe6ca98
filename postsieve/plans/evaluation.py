"""Queries for classifier evaluation and hyperparameter tuning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postsieve.functions.labels import label_from_score
from postsieve.jobs.training import train_text_filter
from postsieve.operators import evaluation, tuning
from postsieve.operators.ensemble import BaseModels
from postsieve.operators.log_odds import (
    attribute_errors_to_terms,
    fit_log_odds,
    zero_stop_word_weights,
    mark_stop_words,
)
from postsieve.operators.scoring import LinearModel, score_rowwise
from postsieve.plans.shared import load_labeled_texts, build_word_segmenter
from postsieve.sources.scratch import checkpoint, spill
from postsieve.sources.tables import Corpus


def accuracy_report(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the three text classifiers on train and dev by accuracy and error rates."""
    corpus = Corpus(spark, folder)
    mails = corpus.splits("train", "dev").filter(F.col("label").isNotNull())
    bags = spill(build_word_segmenter(corpus).bags(mails))
    models = _fit_text_models(corpus, bags.filter(F.col("split") == "train"))
    scores = checkpoint(score_rowwise(bags, **models))
    evaluation.validate_prediction_coverage(
        mails, scores, ["split", "mail_id"], list(models)
    )
    return evaluation.build_summary_table(
        scores,
        evaluation.accuracy_row_specs(
            **{name: label_from_score(F.col(name)) for name in models}
        ),
    )


def model_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the three text classifiers by ROC AUC on dev."""
    corpus = Corpus(spark, folder)
    train, dev = _load_word_bags(corpus)
    models = _fit_text_models(corpus, spill(train))
    return evaluation.compute_roc_auc(score_rowwise(dev, **models), list(models))


def threshold_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Compute true and false positives on dev at every log-odds threshold; choose one that flags at most 1% of ham."""
    return evaluation.compute_threshold_curve(_score_dev(Corpus(spark, folder)))


def score_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Calibrate the overconfident log-odds scores into spam probabilities, fitted on dev."""
    return evaluation.calibrate_scores(_score_dev(Corpus(spark, folder)))


def mailbox_error_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the log-odds classifier's error rates on dev per mailbox, to find where it performs poorly."""
    scored = _score_dev(Corpus(spark, folder)).filter(F.col("mailbox_id").isNotNull())
    return evaluation.compute_error_rates(scored, "mailbox_id")


def error_terms(spark: SparkSession, folder: str) -> DataFrame:
    """List the 100 terms that contribute most to each type of log-odds error on dev, as stop list candidates."""
    corpus = Corpus(spark, folder)
    text_filter = train_text_filter(corpus)
    return attribute_errors_to_terms(
        text_filter.segmenter.bags(load_labeled_texts(corpus, "dev")), text_filter.model
    )


def cross_validate_naive_bayes(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate naive Bayes accuracy by five-fold cross-validation on train mail."""
    corpus = Corpus(spark, folder)
    return tuning.cross_validate(
        spill(build_word_segmenter(corpus).bags(load_labeled_texts(corpus, "train")))
    )


def log_odds_settings_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Grid search the log-odds classifier's count floor, term count weighting and stop word removal on dev."""
    corpus = Corpus(spark, folder)
    return tuning.compare_log_odds_settings(*_load_word_bags(corpus), corpus.stop_list)


def feature_settings_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Compare minimum term counts and term weightings by naive Bayes accuracy on dev."""
    train, dev = _load_word_bags(Corpus(spark, folder))
    return tuning.compare_feature_settings(spill(train), dev)


def logistic_step_search(spark: SparkSession, folder: str) -> DataFrame:
    """Choose the logistic regression's step size by its loss on dev."""
    train, dev = _load_word_bags(Corpus(spark, folder))
    return tuning.search_step_size(spill(train), dev)


def sample_size_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the naive Bayes learning curve: accuracy on dev when trained on 1%, 10%, 50% and 100% of train."""
    return tuning.compute_learning_curve(*_load_word_bags(Corpus(spark, folder)))


def _load_word_bags(corpus: Corpus) -> tuple[DataFrame, DataFrame]:
    """Return the bags of words for labelled train and dev mail, including stop words."""
    segmenter = build_word_segmenter(corpus)
    return segmenter.bags(load_labeled_texts(corpus, "train")), segmenter.bags(
        load_labeled_texts(corpus, "dev")
    )


def _score_dev(corpus: Corpus) -> DataFrame:
    return train_text_filter(corpus).classify(corpus.labeled("dev"))


def _fit_text_models(corpus: Corpus, train: DataFrame) -> dict[str, LinearModel]:
    """Fit all three classifiers on the same bags, so that the text is segmented only once."""
    base_models = BaseModels.fit(train)
    log_odds = zero_stop_word_weights(
        fit_log_odds(mark_stop_words(base_models.stats, corpus.stop_list))
    )
    return {
        "log_odds": log_odds,
        "naive_bayes": base_models.bayes,
        "logistic": base_models.logistic,
    }
