"""Track the live filter's daily accuracy against user reports received soon after delivery."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postsieve.functions.labels import HAM, SPAM
from postsieve.functions.time import DAY, add_duration, utc_date
from postsieve.operators.joins import Lookup
from postsieve.operators.log_odds import TextFilter
from postsieve.sources.arrivals import MESSAGES, REPORTS
from postsieve.sources.store import Store
from postsieve.streaming import runner

_COUNT_COLUMNS = ("messages", "judged", "false_positives", "false_negatives")


def start_daily_accuracy(
    feed: DataFrame,
    reports: DataFrame,
    text_filter: TextFilter,
    output_path: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that maintains the `daily` table.

    A message's ground truth is its earliest report within 24 hours of delivery. Each micro-batch re-evaluates only
    newly delivered or reported messages and adds the count deltas to the table. The 24-hour window limits lookups to
    the partitions for the batch's days and adjacent days.
    """

    def process_batch(
        store: Store, messages: DataFrame, batch_reports: DataFrame
    ) -> None:
        new_messages = MESSAGES.unseen(store, messages)
        new_reports = REPORTS.unseen(store, batch_reports)
        message_days = {
            *new_messages.totals["days"],
            *_include_adjacent_days(new_reports.totals["days"], -1),
        }
        known_reports = new_reports.table.withColumn("new_report", F.lit(True))
        if REPORTS.name in store:
            stored_reports = store.read(
                REPORTS.name, _include_adjacent_days(message_days, +1)
            )
            known_reports = known_reports.unionByName(
                stored_reports.withColumn("new_report", F.lit(False))
            )
        MESSAGES.record(store, new_messages.table)
        REPORTS.record(store, new_reports.table)

        delivered_ids = new_messages.table.select(
            "message_id", F.lit(True).alias("new_message")
        )
        affected_ids = delivered_ids.union(
            new_reports.table.select("message_id", F.lit(False))
        )
        affected_ids = Lookup.of(
            affected_ids.groupBy("message_id").agg(
                F.max("new_message").alias("new_message")
            ),
            "message_id",
        )
        affected_messages = store.read(MESSAGES.name, message_days).join(
            affected_ids.join_side, "message_id"
        )
        deltas = _compute_count_deltas(
            Lookup.of(affected_messages, "message_id"), known_reports
        )
        store.merge(
            "daily",
            _sum_daily_counts(deltas),
            F.year("received_date"),
            _sum_daily_counts,
        )

    return runner.start_feed_and_reports_stream(
        feed,
        reports,
        output_path,
        text_filter.classify,
        process_batch,
        trigger_interval,
    )


def read_daily_accuracy(store: Store) -> DataFrame:
    """Return received_date, messages, judged, false_positives, false_negatives and accuracy for each day."""
    correct = F.col("judged") - F.col("false_positives") - F.col("false_negatives")
    return store.read("daily").withColumn("accuracy", F.try_divide(correct, "judged"))


def _compute_count_deltas(messages: Lookup, reports: DataFrame) -> DataFrame:
    """Return each message's current contribution to the counts minus its contribution before this batch."""
    received_at = F.col("received_at")
    reports_in_window = messages.select("received_at").attach(reports, "inner")
    reports_in_window = reports_in_window.filter(
        F.col("reported_at").between(received_at, add_duration(received_at, DAY))
    )
    report = F.struct("reported_at", "report_id", "label")
    ground_truth = reports_in_window.groupBy("message_id").agg(
        F.min(report)["label"].alias("truth"),
        F.min(F.when(~F.col("new_report"), report))["label"].alias("old_truth"),
    )

    def build_indicators(true_label: Column) -> list[Column]:
        is_misclassified = true_label != F.col("prediction")
        conditions = (
            F.lit(True),
            true_label.isNotNull(),
            is_misclassified & (true_label == HAM),
            is_misclassified & (true_label == SPAM),
        )
        return [F.when(condition, 1).otherwise(0) for condition in conditions]

    was_counted = (~F.col("new_message")).cast("int")
    indicators = zip(
        _COUNT_COLUMNS,
        build_indicators(F.col("truth")),
        build_indicators(F.col("old_truth")),
    )
    deltas = (
        (current - was_counted * previous).alias(name)
        for name, current, previous in indicators
    )
    messages_with_truth = messages.table.join(ground_truth, "message_id", "left")
    return messages_with_truth.select(
        utc_date(received_at).alias("received_date"), *deltas
    )


def _sum_daily_counts(days: DataFrame) -> DataFrame:
    return days.groupBy("received_date").agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    )


def _include_adjacent_days(days: Iterable[str], step: int) -> set[str]:
    return {
        str(date.fromisoformat(day) + offset * DAY)
        for day in days
        for offset in (0, step)
    }
