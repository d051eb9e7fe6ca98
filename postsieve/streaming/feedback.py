"""Streaming updates to relay reputation and the log-odds model from user reports.

Reports do not carry their message's arrival time, and either side can be arbitrarily late. Both are therefore kept in
Spark's keyed state without a watermark, and each batch looks up only its own IDs. Message text is never kept in state.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postsieve.functions.text import clean_text
from postsieve.jobs.updates import stage_count_changes
from postsieve.kernels.summaries import merge_by_message
from postsieve.operators.bags import explode_bags
from postsieve.operators.joins import Lookup
from postsieve.operators.reports import (
    to_summaries,
    class_count_deltas,
    merge_summaries,
    filter_valid_reports,
)
from postsieve.operators.reputation import with_relay
from postsieve.operators.segmentation import Segmenter
from postsieve.operators.term_stats import ClassSizes
from postsieve.sources.archive import archive_texts, fetch_texts
from postsieve.sources.arrivals import MESSAGES
from postsieve.sources.models import stored_class_sizes
from postsieve.sources.store import Store
from postsieve.streaming import runner


def start_reputation_updates(
    feed_df: DataFrame,
    reports_df: DataFrame,
    output_path: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream that updates each relay's reputation from the latest report on any of its messages.

    Each batch appends one summary per affected relay. Summaries are merged on compaction or on read.
    """

    def process_batch(store: Store, matched_df: DataFrame) -> None:
        store.append(
            "reputation",
            _merge_summaries_by_relay(matched_df.filter(F.col("relay").isNotNull())),
            combine=_merge_summaries_by_relay,
        )

    messages_df = with_relay(feed_df).select("message_id", "relay")
    return runner.start_stateful_stream(
        _join_reports_to_messages(messages_df, reports_df),
        output_path,
        process_batch,
        every,
    )


def read_current_reputation(store: Store) -> DataFrame:
    """Return one row per relay with columns relay, label, reported_at, spam_reports and ham_reports."""
    relays_df = _merge_summaries_by_relay(store.read("reputation"))
    return relays_df.select(
        "relay", "latest.label", "latest.reported_at", "spam_reports", "ham_reports"
    )


def start_online_training(
    feed_df: DataFrame,
    reports_df: DataFrame,
    segmenter: Segmenter,
    output_path: str,
    every: str | None = None,
) -> StreamingQuery:
    """Incrementally train a log-odds model, counting each reported message once under its latest label.

    Message text bypasses the streaming state and is written to the store's archive. The state holds only the message ID
    and timestamp needed to look it up. Only newly labeled or relabeled messages are fetched and tokenized; relabeling
    moves a message's term counts from one class to the other.
    """

    def process_batch(store: Store, batch_df: DataFrame) -> None:
        is_match = F.col("latest").isNotNull()
        archive_texts(store, batch_df.filter(~is_match))
        latest_df = (
            batch_df.filter(is_match)
            .groupBy("message_id", "received_at")
            .agg(F.max("latest").alias("latest"))
        )
        label_changes = _record_label_changes(
            store, Lookup.of(latest_df, "message_id", days=F.collect_set(MESSAGES.day))
        )
        changed_texts_df = fetch_texts(store, label_changes.select("spam", "ham"))
        agg_exprs = (
            F.sum(F.col("n") * F.col(class_name)).alias(f"{class_name}_count")
            for class_name in ("spam", "ham")
        )
        deltas_df = (
            explode_bags(segmenter.bags(changed_texts_df))
            .groupBy("term")
            .agg(*agg_exprs)
        )
        stage_count_changes(
            store,
            deltas_df,
            ClassSizes(
                label_changes.totals["spam"] or 0, label_changes.totals["ham"] or 0
            ),
        )

    messages_df = feed_df.select(
        "message_id", "received_at", clean_text(F.col("text")).alias("text")
    )
    combined_df = _join_reports_to_messages(
        messages_df.drop("text"), reports_df
    ).unionByName(messages_df, allowMissingColumns=True)
    return runner.start_stateful_stream(combined_df, output_path, process_batch, every)


def read_current_term_counts(store: Store) -> DataFrame:
    """Return the current term counts with columns term, spam_count, ham_count, spam_mails and ham_mails."""
    return store.read("term_counts").select("*", *stored_class_sizes(store).columns())


def _join_reports_to_messages(
    messages_df: DataFrame, reports_df: DataFrame
) -> DataFrame:
    """Return a stream of report summaries joined to their messages, covering each valid report exactly once.

    To limit join skew, reports are partitioned by report ID and pre-aggregated within each partition, so a heavily
    reported message contributes only a few rows.
    """
    summaries_df = to_summaries(
        filter_valid_reports(reports_df).dropDuplicates(["report_id"])
    )
    merged_df = summaries_df.mapInArrow(
        merge_by_message, summaries_df.schema.toNullable()
    )
    return messages_df.dropDuplicates(["message_id"]).join(merged_df, "message_id")


def _merge_summaries_by_relay(summaries_df: DataFrame) -> DataFrame:
    return merge_summaries(summaries_df, "relay")


def _record_label_changes(store: Store, latest_reports: Lookup) -> Lookup:
    """Append each message's latest report to `verdicts` and return the messages whose label changed.

    The `spam` and `ham` columns hold deltas: +1 for the new class and -1 for the previous one.
    """
    verdicts_df = latest_reports.table
    history_df = (
        store.read("verdicts", latest_reports.totals["days"])
        if "verdicts" in store
        else verdicts_df.limit(0)
    )
    history_df = history_df.join(
        latest_reports.select().join_side, "message_id", "left_semi"
    )
    verdicts_df = verdicts_df.join(
        history_df.groupBy("message_id").agg(F.max("latest").alias("before")),
        "message_id",
        "left",
    )
    verdicts_df = verdicts_df.filter(
        F.col("before").isNull() | (F.col("latest") > F.col("before"))
    )
    store.append("verdicts", verdicts_df.drop("before"), MESSAGES.day)

    new_label = F.col("latest.label")
    old_label = F.col("before.label")
    changed_df = (
        verdicts_df.filter(~new_label.eqNullSafe(old_label))
        .withColumns(class_count_deltas(old_label, new_label))
        .drop("latest", "before")
    )
    return Lookup.of(
        changed_df,
        "message_id",
        spam=F.sum("spam"),
        ham=F.sum("ham"),
        days=F.collect_set(MESSAGES.day),
    )
