"""Classifier evaluation: error rates, audits, ROC AUC, threshold selection and calibration."""

from collections.abc import Sequence

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postsieve.functions.labels import HAM, SPAM, error_type
from postsieve.operators.ordering import aggregate_preceding_rows
from postsieve.sources.scratch import checkpoint, checkpoint_with_aggregates

# Scores with an absolute value below this margin are flagged as close calls.
CLOSE_CALL_MARGIN = 0.2
ERROR_METRICS = (
    "mails",
    "false_positives",
    "false_negatives",
    "accuracy",
    "fp_rate",
    "fn_rate",
)


class CoverageError(ValueError):
    """Raised when emails and predictions do not match one-to-one."""


def validate_prediction_coverage(
    mails: DataFrame,
    predictions: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
) -> None:
    """Raise `CoverageError` unless `mails` and `predictions` match one-to-one on `keys`, with no null `value_cols`."""
    is_complete = F.size(F.array_compact(F.array(*value_cols))) == len(value_cols)
    expected = mails.select(
        *keys,
        F.lit(1).alias("mails"),
        F.lit(0).alias("rows"),
        F.lit(0).alias("complete"),
    )
    actual = predictions.select(*keys, F.lit(0), F.lit(1), is_complete.cast("int"))
    counts = (
        expected.union(actual)
        .groupBy(*keys)
        .agg(*(F.sum(c).alias(c) for c in ("mails", "rows", "complete")))
    )
    num_invalid = counts.filter(
        (F.col("mails") != 1) | (F.col("rows") != 1) | (F.col("complete") != 1)
    ).count()
    if num_invalid:
        raise CoverageError(
            f"{num_invalid} mails do not have exactly one value each for {', '.join(value_cols)}"
        )


def classification_metrics(
    prediction: Column,
    names: Sequence[str] = ERROR_METRICS,
    among: Column | None = None,
) -> dict[str, Column]:
    """Return aggregate expressions comparing `prediction` with `label` on labelled emails, optionally filtered by `among`.

    The error rates are divided by the total email count rather than the class size, so they sum to 1 with accuracy.
    """
    label = F.col("label") if among is None else F.when(among, F.col("label"))
    total = F.count(label)
    correct = F.count_if(label == prediction)
    false_positives = F.count_if((label == HAM) & (prediction == SPAM))
    false_negatives = F.count_if((label == SPAM) & (prediction == HAM))
    metrics = {
        "mails": total,
        "correct": correct,
        "false_positives": false_positives,
        "false_negatives": false_negatives,
        "accuracy": F.try_divide(correct, total),
        "fp_rate": F.try_divide(false_positives, total),
        "fn_rate": F.try_divide(false_negatives, total),
    }
    return {name: metrics[name] for name in names}


def compute_error_rates(predicted: DataFrame, by: str) -> DataFrame:
    """Compute the error metrics of `prediction`, grouped by the column `by`."""
    return predicted.groupBy(by).agg(
        *(
            value.alias(name)
            for name, value in classification_metrics(F.col("prediction")).items()
        )
    )


def accuracy_row_specs(**predictions: Column) -> list[dict]:
    """Return `build_summary_table` row specs with each model's error metrics on train and dev, even for an empty split."""
    return [
        {
            "model": model,
            "split": split,
            **classification_metrics(prediction, among=F.col("split") == split),
        }
        for model, prediction in predictions.items()
        for split in ("train", "dev")
    ]


def compute_accuracy_by_model(
    predicted: DataFrame, models: Sequence[str]
) -> list[dict]:
    """Collect the `accuracy_row_specs` metrics for any number of prediction columns, in one long-format aggregation."""
    unpivoted = predicted.unpivot(
        ["split", "label"], list(models), "model", "prediction"
    )
    rates = compute_error_rates(
        unpivoted.withColumn("line", F.struct("model", "split")), "line"
    ).collect()
    metrics_by_key = {tuple(key): values for key, *values in rates}
    empty_metrics = (0, 0, 0, None, None, None)
    keys = ((model, split) for model in models for split in ("train", "dev"))
    return [
        dict(
            zip(
                ("model", "split", *ERROR_METRICS),
                (*key, *metrics_by_key.get(key, empty_metrics)),
            )
        )
        for key in keys
    ]


def build_summary_table(scored: DataFrame, row_specs: Sequence[dict]) -> DataFrame:
    """Return one row per spec in a single pass. Each spec maps column names to literals or aggregates over `scored`."""
    return scored.agg(to_struct_array(row_specs).alias("lines")).select(
        F.inline("lines")
    )


def to_struct_array(row_specs: Sequence[dict]) -> Column:
    return F.array(
        *(
            F.struct(*(F.lit(value).alias(name) for name, value in spec.items()))
            for spec in row_specs
        )
    )


def audit_kinds(margin: float = CLOSE_CALL_MARGIN) -> Column:
    """Return the audit categories of a scored email: false_positive, false_negative or close_call. Empty if unlabelled."""
    close_call = F.when(
        F.col("label").isNotNull() & (F.abs("score") < margin), "close_call"
    )
    return F.array_compact(
        F.array(error_type(F.col("label"), F.col("prediction")), close_call)
    )


def compute_roc_auc(scored: DataFrame, models: Sequence[str]) -> DataFrame:
    """Return model, spam_mails, ham_mails and auc for each score column, with scores rounded to nine decimals.

    AUC is the exact fraction of correctly ranked (spam, ham) pairs, with ties counting one half. Cumulative
    counts avoid a cross join: the spam at each distinct score outranks all ham with a lower score.
    """
    unpivoted = scored.unpivot("label", list(models), "model", "score")
    counts = checkpoint(
        count_by_class(unpivoted, "model", F.round("score", 9).alias("score"))
    )
    counts = aggregate_preceding_rows(
        counts, ["model"], ["score"], ham_below=(F.sum, F.col("ham"))
    )
    concordant = F.col("spam") * (F.coalesce("ham_below", F.lit(0)) + F.col("ham") / 2)

    def build_row_spec(model: str) -> dict:
        spam, ham, u_stat = (
            F.sum(F.when(F.col("model") == model, c))
            for c in (F.col("spam"), F.col("ham"), concordant)
        )
        auc = F.try_divide(u_stat, spam.cast("double") * ham)
        return {
            "model": model,
            "spam_mails": F.zeroifnull(spam),
            "ham_mails": F.zeroifnull(ham),
            "auc": auc,
        }

    return build_summary_table(counts, [build_row_spec(model) for model in models])


def compute_threshold_curve(scored: DataFrame, max_ham_percent: float = 1) -> DataFrame:
    """Compute blocked counts, recall and precision when blocking at or above each `milli_score` threshold.

    `chosen` marks the lowest threshold that blocks at most `max_ham_percent` percent of ham.
    """
    counts = count_by_class(scored, F.floor(F.col("score") * 1000).alias("milli_score"))
    counts, totals = checkpoint_with_aggregates(
        counts, spam=F.sum("spam"), ham=F.sum("ham")
    )
    total_spam = totals["spam"] or 0
    total_ham = totals["ham"] or 0
    counts = aggregate_preceding_rows(
        counts.withColumn("curve", F.lit(0)),
        by=["curve"],
        order=["milli_score"],
        spam_below=(F.sum, F.col("spam")),
        ham_below=(F.sum, F.col("ham")),
        next_lower=(F.max, F.struct("milli_score", "ham")),
    )
    spam_blocked = total_spam - F.zeroifnull("spam_below")
    ham_blocked = total_ham - F.zeroifnull("ham_below")

    def is_within_limit(false_positives: Column) -> Column:
        return F.coalesce(
            100 * false_positives <= max_ham_percent * total_ham, F.lit(False)
        )

    return counts.select(
        "milli_score",
        spam_blocked.alias("spam_blocked"),
        ham_blocked.alias("ham_blocked"),
        F.try_divide(spam_blocked, F.lit(total_spam)).alias("recall"),
        (spam_blocked / (spam_blocked + ham_blocked)).alias("block_precision"),
        (
            is_within_limit(ham_blocked)
            & ~is_within_limit(ham_blocked + F.col("next_lower.ham"))
        ).alias("chosen"),
    )


def calibrate_scores(scored: DataFrame) -> DataFrame:
    """Fit an isotonic regression to each score bin's spam rate. Returns score_bin, mails, spam_mails and probability."""
    bins = count_by_class(scored, F.floor("score").alias("score_bin"))
    bins = bins.select(
        "score_bin",
        (F.col("spam") + F.col("ham")).alias("mails"),
        F.col("spam").alias("spam_mails"),
    )
    bins, totals = checkpoint_with_aggregates(bins, bins=F.count("*"))
    if not totals["bins"]:
        return bins.withColumn("probability", F.lit(None).cast("double"))
    points = bins.withColumns(
        {
            "x": F.col("score_bin").cast("double"),
            "share": F.col("spam_mails") / F.col("mails"),
        }
    )
    isotonic = IsotonicRegression(
        featuresCol="x",
        labelCol="share",
        weightCol="mails",
        predictionCol="probability",
    )
    return isotonic.fit(points).transform(points).select(*bins.columns, "probability")


def count_by_class(scored: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Count `spam` and `ham` emails, grouped by `group_cols`."""
    counts = (
        F.count_if(F.col("label") == label).alias(name)
        for name, label in (("spam", SPAM), ("ham", HAM))
    )
    return scored.filter(F.col("label").isNotNull()).groupBy(*group_cols).agg(*counts)
