"""Queries for naive Bayes, logistic regression and stacked ensembles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postsieve.functions.labels import label_from_score
from postsieve.jobs.classifiers import run_committee, run_logistic, run_stacked
from postsieve.jobs.release import release_best
from postsieve.jobs.stacks import (
    RULE_FEATURE_CUTS,
    run_margin_stack,
    run_out_of_fold_stack,
    run_stack_with_rules,
)
from postsieve.jobs.training import fit_logistic_with_checkpoints, train_stacked_model
from postsieve.operators import naive_bayes
from postsieve.operators.bags import hash_bags
from postsieve.operators.ensemble import (
    MARGIN_COLUMNS,
    VERDICT_INPUTS,
    BaseModels,
    TrainingConfig,
)
from postsieve.operators.evaluation import count_by_class
from postsieve.operators.features import Vocabulary
from postsieve.operators.logistic import fit_logistic, fit_lbfgs
from postsieve.operators.scoring import classify, classify_rowwise, score
from postsieve.operators.stacking import fit_stack
from postsieve.operators.term_stats import count_terms
from postsieve.plans.shared import (
    build_document_bags,
    load_labeled_texts,
    texts,
    build_word_segmenter,
)
from postsieve.sources.models import load_stacked
from postsieve.sources.scratch import checkpoint, create_scratch_folder, spill
from postsieve.sources.store import Store
from postsieve.sources.tables import Corpus


def naive_bayes_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit multinomial naive Bayes on the TF-IDF features of train mail and return its parameters."""
    corpus = Corpus(spark, folder)
    stats = count_terms(
        build_word_segmenter(corpus).bags(load_labeled_texts(corpus, "train"))
    )
    parameters = (
        naive_bayes.fit_naive_bayes(stats)
        .parameters()
        .join(Vocabulary.fit(stats).terms.join_side, "term")
    )
    return parameters.select("label", "term_id", "term", "log_prior", "log_likelihood")


def naive_bayes_predict(spark: SparkSession, folder: str) -> DataFrame:
    """Classify every split with naive Bayes."""
    corpus = Corpus(spark, folder)
    segmenter = build_word_segmenter(corpus)
    model = naive_bayes.fit_naive_bayes(
        count_terms(segmenter.bags(load_labeled_texts(corpus, "train")))
    )
    return classify_rowwise(segmenter.bags(corpus.splits()), model.linear, "margin")


def hashed_naive_bayes(spark: SparkSession, folder: str) -> DataFrame:
    """Classify dev mail with naive Bayes, using feature hashing instead of a vocabulary."""
    corpus = Corpus(spark, folder)
    segmenter = build_word_segmenter(corpus)
    model = naive_bayes.fit_hashed(
        count_terms(hash_bags(segmenter.words(load_labeled_texts(corpus, "train"))))
    )
    return classify_rowwise(
        hash_bags(segmenter.words(texts(corpus, "dev"))), model.linear, "margin"
    )


def semi_supervised_bayes(spark: SparkSession, folder: str) -> DataFrame:
    """Adapt naive Bayes to test mail with five rounds of self-training on soft labels."""
    corpus = Corpus(spark, folder)
    segmenter = build_word_segmenter(corpus)
    stats = count_terms(segmenter.bags(load_labeled_texts(corpus, "train")))
    bags = spill(segmenter.bags(texts(corpus, "test")))
    initial_model = naive_bayes.fit_naive_bayes(stats).linear
    adapted_model = naive_bayes.fit_semi_supervised(stats, bags)
    return score(bags, start_margin=initial_model, margin=adapted_model).withColumn(
        "prediction", label_from_score(F.col("margin"))
    )


def logistic_job(spark: SparkSession, folder: str) -> DataFrame:
    """Train logistic regression, score every split, report accuracy and write the test predictions."""
    return run_logistic(Corpus(spark, folder), create_scratch_folder(spark, "logistic"))


def logistic_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit logistic regression with resumable checkpoints and return its weights."""
    return fit_logistic_with_checkpoints(
        Corpus(spark, folder), create_scratch_folder(spark, "logistic-fit")
    )


def logistic_converged(spark: SparkSession, folder: str) -> DataFrame:
    """Return logistic regression weights fitted to convergence with L-BFGS, whereas `logistic_fit` stops early."""
    corpus = Corpus(spark, folder)
    bags = spill(build_word_segmenter(corpus).bags(load_labeled_texts(corpus, "train")))
    stats = count_terms(bags)
    vocabulary = Vocabulary.fit(stats)
    weights, objective = fit_lbfgs(bags, stats, vocabulary)
    weights_df = vocabulary.table_with(weight=weights)
    return weights_df.select(
        "term_id", "term", "weight", F.lit(objective).alias("objective")
    )


def spaced_text_logistic(spark: SparkSession, folder: str) -> DataFrame:
    """Classify space-separated documents with logistic regression. The vocabulary may not fit on a single machine."""
    bags = build_document_bags(Corpus(spark, folder))
    stats = count_terms(bags)
    return classify(
        bags,
        fit_logistic(bags, stats, Vocabulary.fit(stats, id_type="bigint")),
        "margin",
    )


def stacked_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stack both base models' predictions with boosted trees, report accuracy and write the test predictions."""
    predictions = run_stacked(
        Corpus(spark, folder), create_scratch_folder(spark, "stacked")
    )
    return predictions.select(
        "split", "mail_id", "label", *VERDICT_INPUTS, "prediction"
    )


def sampled_stacked_job(spark: SparkSession, folder: str) -> DataFrame:
    """Like `stacked_job`, but fit the base models on a random half so the meta-model also trains on held-out mail."""
    predictions = run_stacked(
        Corpus(spark, folder),
        create_scratch_folder(spark, "stacked"),
        TrainingConfig(base_fraction=0.5),
    )
    return predictions.select(
        "split", "mail_id", "label", "in_base", *MARGIN_COLUMNS, "prediction"
    )


def boosted_stack_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Return the train class counts and the meta-model's margin and prediction for each pair of base predictions."""
    corpus = Corpus(spark, folder)
    bags = spill(build_word_segmenter(corpus).bags(load_labeled_texts(corpus, "train")))
    base_predictions = checkpoint(
        BaseModels.fit(bags).apply(bags).drop(*MARGIN_COLUMNS)
    )
    meta_model = fit_stack(base_predictions, VERDICT_INPUTS)
    pair_counts = count_by_class(base_predictions, *VERDICT_INPUTS).withColumnsRenamed(
        {"spam": "spam_mails", "ham": "ham_mails"}
    )
    return pair_counts.withColumns(
        {"margin": meta_model.margin, "prediction": meta_model.prediction}
    )


def save_and_reload_models(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save the stacked model, then reload it and classify test mail."""
    corpus = Corpus(spark, folder)
    model_path = create_scratch_folder(spark, "model")
    train_stacked_model(corpus, model_path)
    return (
        load_stacked(Store(spark, model_path))
        .classify(texts(corpus, "test"))
        .select("mail_id", *MARGIN_COLUMNS, "prediction")
    )


def stack_with_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Classify dev mail with a stacked model that combines both text models with contact and relay rule features."""
    predictions = run_stack_with_rules(
        Corpus(spark, folder), create_scratch_folder(spark, "rule-stack")
    )
    return predictions.select(
        "mail_id", *VERDICT_INPUTS, *RULE_FEATURE_CUTS, "prediction"
    )


def out_of_fold_stack(spark: SparkSession, folder: str) -> DataFrame:
    """Classify dev mail with a stacked model trained on the base models' out-of-fold margins."""
    return run_out_of_fold_stack(
        Corpus(spark, folder), create_scratch_folder(spark, "fold-stack")
    ).drop("label")


def margin_stack(spark: SparkSession, folder: str) -> DataFrame:
    """Classify dev mail with a stacked model that uses the margins of five text models, not just their predictions."""
    return run_margin_stack(
        Corpus(spark, folder), create_scratch_folder(spark, "margin-stack")
    )


def stack_many_models(spark: SparkSession, folder: str) -> DataFrame:
    """Stack 30 classifiers, each trained on 10% of the mail, report on all of them and write the test predictions."""
    predictions = run_committee(
        Corpus(spark, folder), create_scratch_folder(spark, "committee")
    )
    return predictions.select("split", "mail_id", "label", "verdicts", "prediction")


def release_best_model(spark: SparkSession, folder: str) -> DataFrame:
    """Select the best classifier on dev mail, refit it on all labelled mail, save it and classify test mail."""
    return release_best(Corpus(spark, folder), create_scratch_folder(spark, "release"))
