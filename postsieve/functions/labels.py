"""Class labels and column expressions for predictions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

HAM = 0
SPAM = 1
UNKNOWN = -1


def parse_label(raw_label: Column) -> Column:
    """Return 1 for exactly '1', 0 for exactly '0' and null for anything else, such as ' 1' or '1.0'."""
    return F.when(raw_label == "1", SPAM).when(raw_label == "0", HAM)


def label_from_score(score: Column) -> Column:
    """Return the spam label for a positive score and the ham label otherwise."""
    return (score > 0).cast("int")


def snap_to_zero(value: Column, tolerance: float) -> Column:
    """Set values within `tolerance` of zero to zero, so that floating-point error never decides a prediction."""
    return F.when(F.abs(value) <= tolerance, 0.0).otherwise(value)


def error_type(label: Column, prediction: Column) -> Column:
    """Return 'false_positive' for misclassified ham, 'false_negative' for misclassified spam and null otherwise."""
    return F.when((label == HAM) & (prediction == SPAM), "false_positive").when(
        (label == SPAM) & (prediction == HAM), "false_negative"
    )


def log_loss(label: Column, margin: Column) -> Column:
    """Compute ln(1 + exp(margin)) - label * margin in a numerically stable form that cannot overflow."""
    return (
        F.greatest(margin, F.lit(0.0)) + F.log1p(F.exp(-F.abs(margin))) - label * margin
    )
