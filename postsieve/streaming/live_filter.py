"""Streaming jobs that score incoming mail and aggregate hourly rule hits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postsieve.functions.time import HOUR, period_start, add_duration, utc_date
from postsieve.operators.joins import Lookup
from postsieve.operators.reputation import (
    build_reputation_lookup,
    with_trust_vote,
    with_rule_inputs,
)
from postsieve.sources.arrivals import MESSAGES
from postsieve.sources.models import load_text_filter
from postsieve.sources.store import Store
from postsieve.streaming import runner

_HOURLY_COUNT_COLUMNS = ("messages", "contact_hits", "spam_relay_hits", "late_messages")


def start_scoring(
    feed_df: DataFrame, model_path: str, output_path: str, every: str | None = None
) -> StreamingQuery:
    """Score messages with the filter saved at `model_path` and append one row per message to the `messages` table.

    Output columns: message_id, mailbox_id, received_at, score, prediction, flag and trust.
    """
    model_store = Store(feed_df.sparkSession, model_path)
    text_filter = load_text_filter(model_store)
    reputation_lookup = build_reputation_lookup(model_store.read("reputation"))

    def process_batch(store: Store, batch_df: DataFrame) -> None:
        # Deduplicate after scoring: scoring a few replayed messages is far cheaper than shuffling all the text.
        new_messages_df = MESSAGES.unseen(store, text_filter.classify(batch_df)).table
        MESSAGES.record(
            store, with_trust_vote(new_messages_df, reputation_lookup).drop("relay")
        )

    return runner.start(
        with_rule_inputs(feed_df).drop("sent_at"), output_path, process_batch, every
    )


def start_hourly_counts(
    feed_df: DataFrame,
    reputation_lookup: Lookup,
    output_path: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain message and rule hit counts per UTC hour of `sent_at` in the `hourly` table, never dropping late data.

    The event time falls back to `received_at` when `sent_at` is null. A message counts as late if it was received
    more than an hour after it was sent.
    """
    event_time = F.coalesce("sent_at", "received_at")

    def sum_by_hour(counts_df: DataFrame) -> DataFrame:
        return counts_df.groupBy("hour_start").agg(
            *(F.sum(name).alias(name) for name in _HOURLY_COUNT_COLUMNS)
        )

    def process_batch(store: Store, batch_df: DataFrame) -> None:
        new_messages_df = MESSAGES.unseen(store, batch_df).table
        MESSAGES.record(store, new_messages_df.select("message_id", "received_at"))
        conditions = (
            F.lit(True),
            F.col("flag") == 1,
            F.col("trust") == -1,
            F.col("received_at") > add_duration(event_time, HOUR),
        )
        indicator_cols = (
            condition.cast("bigint").alias(name)
            for name, condition in zip(_HOURLY_COUNT_COLUMNS, conditions)
        )
        deltas_df = sum_by_hour(
            with_trust_vote(new_messages_df, reputation_lookup).select(
                period_start(event_time, HOUR).alias("hour_start"), *indicator_cols
            )
        )
        store.merge(
            "hourly", deltas_df, F.year(utc_date(F.col("hour_start"))), sum_by_hour
        )

    return runner.start(
        with_rule_inputs(feed_df).drop("text", "mailbox_id"),
        output_path,
        process_batch,
        every,
    )
