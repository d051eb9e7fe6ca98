"""Naive Bayes and logistic regression base models, and the stacking features derived from them."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postsieve.functions.chance import DEFAULT_SEED, draw, is_sampled
from postsieve.functions.labels import label_from_score
from postsieve.operators.bags import get_mail_columns
from postsieve.operators.features import Vocabulary
from postsieve.operators.logistic import (
    Descent,
    GradientDescentConfig,
    run_gradient_descent,
    fit_logistic,
    to_linear_models,
)
from postsieve.operators.naive_bayes import fit_per_subset, fit_naive_bayes
from postsieve.operators.scoring import LinearModel, score, score_rowwise
from postsieve.operators.stacking import VERDICT_CUTS
from postsieve.operators.term_stats import (
    MIN_COUNT,
    TermStats,
    count_terms,
    count_terms_in_subsets,
)
from postsieve.session import run_concurrently

MARGIN_COLUMNS = ("bayes_margin", "logistic_margin")
VERDICT_INPUTS = {"bayes_prediction": VERDICT_CUTS, "logistic_prediction": VERDICT_CUTS}


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling settings and hyperparameters for the TF-IDF models.

    `sample_fraction` of the labelled training emails are used to fit the vocabulary, IDF weights and stacking model;
    `base_fraction` of that sample is used to fit naive Bayes and logistic regression.
    """

    min_count: int = MIN_COUNT
    schedule: GradientDescentConfig = GradientDescentConfig()
    sample_fraction: float = 1.0
    base_fraction: float = 1.0
    seed: int = DEFAULT_SEED

    def sample(self, mails: DataFrame) -> DataFrame:
        """Return the training sample of a DataFrame with split, mail_id and label columns."""
        return mails.filter(self.in_sample)

    @property
    def in_sample(self) -> Column:
        is_train = (F.col("split") == "train") & F.col("label").isNotNull()
        if self.sample_fraction == 1:
            return is_train
        return is_train & is_sampled(F.col("mail_id"), self.sample_fraction, self.seed)

    @property
    def in_base(self) -> Column:
        """Whether a training row is used to fit the base models."""
        return is_sampled(F.col("mail_id"), self.base_fraction, self.seed, "base")


@dataclass(frozen=True)
class BaseModels:
    stats: TermStats
    vocabulary: Vocabulary
    bayes: LinearModel
    logistic: LinearModel

    @classmethod
    def fit(
        cls, bags: DataFrame, config: TrainingConfig = TrainingConfig()
    ) -> "BaseModels":
        """Fit the vocabulary and both base models on labelled `bags`. Reads `bags` twice."""
        if config.base_fraction == 1:
            stats = base_stats = count_terms(bags)
        else:
            stats, base_stats = count_terms_in_subsets(
                bags, [F.lit(True), config.in_base]
            )
            bags = bags.filter(config.in_base)
        vocabulary, bayes = run_concurrently(
            bags.sparkSession,
            lambda: Vocabulary.fit(stats, config.min_count),
            lambda: fit_naive_bayes(base_stats, stats.idf(config.min_count)).linear,
        )
        return cls(
            stats,
            vocabulary,
            bayes,
            fit_logistic(bags, base_stats, vocabulary, config.schedule),
        )

    def apply(self, bags: DataFrame) -> DataFrame:
        return predict_base_models(bags, self.bayes, self.logistic)


def predict_base_models(
    bags: DataFrame, bayes: LinearModel, logistic: LinearModel
) -> DataFrame:
    """Replace `bag` with both models' margins and 0/1 predictions."""
    margins = score_rowwise(bags, bayes_margin=bayes, logistic_margin=logistic)
    return margins.withColumns(
        {
            name: label_from_score(F.col(margin))
            for name, margin in zip(VERDICT_INPUTS, MARGIN_COLUMNS)
        }
    )


def compute_out_of_fold_margins(
    train: DataFrame, holdout: DataFrame, folds: int = 5, seed: int = DEFAULT_SEED
) -> tuple[DataFrame, DataFrame]:
    """Compute base model margins without leakage: no email is scored by a model or vocabulary fitted on it.

    Each labelled `train` email is scored by models fitted on the other folds, and each `holdout` email by
    models fitted on all of `train`. All fits share their passes over the data; `train` is read three times.
    """
    mail_cols = get_mail_columns(train)
    train = train.withColumn(
        "fold", F.pmod(draw(F.col("mail_id"), seed, "fold"), F.lit(folds)).cast("int")
    )
    subsets = count_terms_in_subsets(
        train, [F.col("fold") != fold for fold in range(folds + 1)]
    )
    subsets[-1].sizes.require_both()

    # The last subset holds nothing out, so its vocabulary is a superset of every fold's vocabulary.
    vocabulary = Vocabulary.fit(subsets[-1])
    idfs = vocabulary.vectors(subsets[-1].terms, *(stats.idf() for stats in subsets))
    initial_states = [
        Descent.start(idfs[fold], stats.sizes.total, held_out=[fold])
        for fold, stats in enumerate(subsets)
    ]
    models = {
        "bayes_margin": [model.linear for model in fit_per_subset(subsets)],
        "logistic_margin": to_linear_models(
            vocabulary, run_gradient_descent(train, vocabulary, initial_states)
        ),
    }

    scored = score(
        train,
        **{
            f"{name}_{fold}": models[name][fold]
            for name in MARGIN_COLUMNS
            for fold in range(folds)
        },
    )
    oof_cols = (
        F.array(*(f"{name}_{fold}" for fold in range(folds)))[F.col("fold")].alias(name)
        for name in MARGIN_COLUMNS
    )
    return scored.select(*mail_cols, *oof_cols), score(
        holdout, **{name: models[name][-1] for name in MARGIN_COLUMNS}
    )
