"""Hyperparameter tuning on held-out mail. Each comparison fits all its candidates in shared passes over the data."""

from collections.abc import Sequence
from dataclasses import replace
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postsieve.functions.chance import DEFAULT_SEED, is_sampled
from postsieve.functions.labels import log_loss, label_from_score
from postsieve.operators.evaluation import classification_metrics, build_summary_table
from postsieve.operators.features import Vocabulary
from postsieve.operators.log_odds import (
    fit_log_odds,
    zero_stop_word_weights,
    mark_stop_words,
)
from postsieve.operators.logistic import (
    GradientDescentConfig,
    run_gradient_descent,
    to_linear_models,
    init_gradient_descent,
)
from postsieve.operators.naive_bayes import NaiveBayes, fit_per_subset, fit_grid
from postsieve.operators.scoring import LinearModel, score
from postsieve.operators.term_stats import count_terms, count_terms_in_subsets


def cross_validate(bags: DataFrame, folds: int = 5) -> DataFrame:
    """Compute naive Bayes accuracy per fold (mail_id modulo `folds`), training only on the other folds.

    The labelled `bags` are read twice. Accuracy is null for a fold whose training data lacks a class.
    """
    fold = F.pmod("mail_id", F.lit(folds))
    models = fit_per_subset(
        count_terms_in_subsets(bags, [fold != held_out for held_out in range(folds)])
    )
    scored, margins = _score_all_models(bags, [model.linear for model in models])
    row_specs = [
        {
            "fold": held_out,
            **_naive_bayes_metrics(model, margin, among=fold == held_out),
        }
        for held_out, (model, margin) in enumerate(zip(models, margins))
    ]
    return build_summary_table(scored, row_specs).filter(F.col("mails") > 0)


def compute_learning_curve(
    train: DataFrame,
    dev: DataFrame,
    percents: Sequence[int] = (1, 10, 50, 100),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute naive Bayes accuracy on `dev` for models trained on nested samples of `train`."""
    sample_filters = [
        is_sampled(F.col("mail_id"), percent / 100, seed) for percent in percents
    ]
    models = fit_per_subset(count_terms_in_subsets(train, sample_filters))
    scored, margins = _score_all_models(dev, [model.linear for model in models])
    row_specs = [
        {
            "sample_percent": percent,
            "train_mails": _bigint_literal(model.sizes.total),
            **_naive_bayes_metrics(model, margin),
        }
        for percent, model, margin in zip(percents, models, margins)
    ]
    return (
        build_summary_table(scored, row_specs)
        .withColumnRenamed("mails", "dev_mails")
        .drop("correct")
    )


def compare_feature_settings(
    train: DataFrame, dev: DataFrame, min_counts: Sequence[int] = (1, 3, 10)
) -> DataFrame:
    """Compute naive Bayes accuracy on `dev` per minimum term count and term weighting. `train` is read twice."""
    models = fit_grid(train, count_terms(train), min_counts)
    scored, margins = _score_all_models(
        dev, [model.linear for model in models.values()]
    )
    row_specs = [
        {
            "min_count": min_count,
            "tf_mode": tf_mode,
            **_naive_bayes_metrics(model, margin),
        }
        for ((min_count, tf_mode), model), margin in zip(models.items(), margins)
    ]
    return build_summary_table(scored, row_specs)


def compare_log_odds_settings(
    train: DataFrame,
    dev: DataFrame,
    stop_list: DataFrame,
    floor_exponents: Sequence[int] = (-30, -5),
) -> DataFrame:
    """Compute log-odds errors on `dev` over a grid of count floor, term count weighting and stop word removal.

    The bags must still contain their stop words.
    """
    stats = mark_stop_words(count_terms(train), stop_list)

    def fit_model(
        exponent: int, weighted: bool, stop_words_removed: bool
    ) -> LinearModel:
        base_model = fit_log_odds(stats, weighted, 10.0**exponent)
        return zero_stop_word_weights(base_model) if stop_words_removed else base_model

    grid = list(product(floor_exponents, (False, True), (False, True)))
    scored, scores = _score_all_models(dev, [fit_model(*params) for params in grid])
    param_names = "floor_exponent", "weighted", "stop_words_removed"
    metric_names = "mails", "false_positives", "false_negatives", "accuracy"
    row_specs = [
        dict(zip(param_names, params))
        | classification_metrics(label_from_score(score_col), metric_names)
        for params, score_col in zip(grid, scores)
    ]
    return build_summary_table(scored, row_specs)


def search_step_size(
    train: DataFrame, dev: DataFrame, steps: Sequence[float] = (0.005, 0.05, 0.5)
) -> DataFrame:
    """Compute logistic regression loss on `dev` per step size; ties go to the smallest step. `train` is read twice."""
    stats = count_terms(train)
    vocabulary = Vocabulary.fit(stats)
    initial_state = init_gradient_descent(stats, vocabulary)
    fits = run_gradient_descent(
        train,
        vocabulary,
        [
            replace(initial_state, schedule=GradientDescentConfig(step=step))
            for step in sorted(steps)
        ],
    )
    scored, margins = _score_all_models(dev, to_linear_models(vocabulary, fits))

    losses = F.array(*(F.avg(log_loss(F.col("label"), margin)) for margin in margins))
    best_candidate = F.coalesce(F.array_position(losses, F.array_min(losses)), F.lit(1))
    row_specs = [
        {
            "candidate": candidate,
            "step": fit.schedule.step,
            "rounds": fit.iterations,
            "log_loss": losses[candidate - 1],
            **classification_metrics(label_from_score(margin), ["accuracy"]),
            "best": best_candidate == candidate,
        }
        for candidate, (fit, margin) in enumerate(zip(fits, margins), 1)
    ]
    return build_summary_table(scored, row_specs)


def _score_all_models(
    bags: DataFrame, models: Sequence[LinearModel]
) -> tuple[DataFrame, list[Column]]:
    models_by_name = {f"score_{index}": model for index, model in enumerate(models)}
    return score(bags, **models_by_name), [F.col(name) for name in models_by_name]


def _naive_bayes_metrics(
    model: NaiveBayes, margin: Column, among: Column | None = None
) -> dict[str, Column]:
    metrics = classification_metrics(
        label_from_score(margin), ("mails", "correct", "accuracy"), among
    )
    nullable_metrics = {
        name: F.when(F.lit(model.sizes.has_both), metrics[name])
        for name in ("correct", "accuracy")
    }
    return {
        "vocabulary_size": _bigint_literal(model.vocabulary_size),
        "mails": metrics["mails"],
        **nullable_metrics,
    }


def _bigint_literal(value: int) -> Column:
    return F.lit(value).cast("bigint")
