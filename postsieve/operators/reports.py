"""User spam reports, aggregated into summaries that can be merged in any order.

A summary has `latest`, the most recent report as (reported_at, report_id, label), and the counts
`spam_reports` and `ham_reports`. Pre-aggregating reduces a heavily reported message to a single row.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postsieve.functions.labels import HAM, SPAM, parse_label


def filter_valid_reports(reports: DataFrame) -> DataFrame:
    """Parse `label` to an integer and keep the reports with a valid label and a non-null message_id."""
    parsed = reports.withColumn("label", parse_label(F.col("label")))
    return parsed.filter(F.col("label").isNotNull() & F.col("message_id").isNotNull())


def to_summaries(reports: DataFrame) -> DataFrame:
    """Convert each valid report to a summary with its message_id. `reports` must already be deduplicated."""
    return reports.select(
        "message_id",
        F.struct("reported_at", "report_id", "label").alias("latest"),
        (F.col("label") == SPAM).cast("bigint").alias("spam_reports"),
        (F.col("label") == HAM).cast("bigint").alias("ham_reports"),
    )


def merge_summaries(summaries: DataFrame, *keys: str) -> DataFrame:
    """Merge summaries by key, summing the counts and keeping the latest report. Ties go to the largest report_id."""
    return summaries.groupBy(*keys).agg(
        F.max("latest").alias("latest"),
        F.sum("spam_reports").alias("spam_reports"),
        F.sum("ham_reports").alias("ham_reports"),
    )


def class_count_deltas(old_label: Column, new_label: Column) -> dict[str, Column]:
    """Return the `spam` and `ham` count deltas: +1 for a message's new class and -1 for its previous class, if any."""
    return {
        class_name: (new_label == label).cast("int")
        - old_label.eqNullSafe(label).cast("int")
        for class_name, label in (("spam", SPAM), ("ham", HAM))
    }
