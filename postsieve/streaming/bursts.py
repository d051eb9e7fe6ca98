"""Sessionize each relay's messages into bursts: runs with no long gap between messages, typical of spam campaigns."""

from bisect import bisect_left
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postsieve.functions.time import DAY, period_start, add_duration, utc_date
from postsieve.operators.reputation import with_rule_inputs
from postsieve.sources.arrivals import MESSAGES
from postsieve.sources.scratch import checkpoint_with_aggregates
from postsieve.sources.store import Store
from postsieve.streaming import runner

MAX_GAP = timedelta(minutes=30)


def start_burst_detection(
    feed: DataFrame,
    output_path: str,
    trigger_interval: str | None = None,
    gap: timedelta = MAX_GAP,
) -> StreamingQuery:
    """Start a query that maintains the `bursts` table: relay, first_sent, last_sent, messages, contact_hits.

    A late-arriving message can extend or merge existing bursts. The table is partitioned by each
    burst's start and end day, so a micro-batch rewrites only the partitions that it could affect.
    """
    if not timedelta(0) < gap <= DAY:
        raise ValueError(f"gap must be positive and at most a day, not {gap}")
    partition_key = F.concat_ws(
        "_",
        *(F.unix_date(utc_date(F.col(bound))) for bound in ("first_sent", "last_sent")),
    )

    def process_batch(store: Store, batch: DataFrame) -> None:
        new_messages = MESSAGES.unseen(store, batch).table
        MESSAGES.record(store, new_messages.select("message_id", "received_at"))
        partial_bursts = _aggregate_by_time_slot(new_messages, gap)
        affected_partitions = []
        if store.partitions("bursts"):
            padded_bounds = [
                add_duration(F.col(bound), offset)
                for bound in ("first_sent", "last_sent")
                for offset in (-gap, 0 * gap, gap)
            ]
            days = F.flatten(
                F.array(
                    *(
                        F.collect_set(F.unix_date(utc_date(timestamp)))
                        for timestamp in padded_bounds
                    )
                )
            )
            partial_bursts, aggregates = checkpoint_with_aggregates(
                partial_bursts, days=F.sort_array(days)
            )
            affected_partitions = [
                part
                for part in store.partitions("bursts")
                if _partition_overlaps_days(part, aggregates["days"])
            ]
            partial_bursts = partial_bursts.unionByName(
                store.read("bursts", affected_partitions)
            )
        store.replace_partitions(
            "bursts",
            affected_partitions,
            merge_bursts(partial_bursts, gap),
            partition_key,
        )

    messages = with_rule_inputs(feed).drop("text", "mailbox_id")
    return runner.start(
        messages.dropna(subset=["relay", "sent_at"]),
        output_path,
        process_batch,
        trigger_interval,
    )


def merge_bursts(bursts: DataFrame, gap: timedelta) -> DataFrame:
    """Merge each relay's bursts that overlap or are at most `gap` apart."""
    relay_window = Window.partitionBy("relay").orderBy("first_sent", "last_sent")
    previous_end = F.max("last_sent").over(
        relay_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_start_flags = bursts.withColumn(
        "opens",
        F.when(F.col("first_sent") <= add_duration(previous_end, gap), 0).otherwise(1),
    )
    with_burst_ids = with_start_flags.withColumn(
        "burst", F.sum("opens").over(relay_window)
    )
    return _aggregate_bursts(with_burst_ids, "burst")


def _aggregate_by_time_slot(messages: DataFrame, gap: timedelta) -> DataFrame:
    """Pre-aggregate to one row per relay and time slot of length `gap`, which limits skew from busy relays.

    This is safe because a relay's messages in the same slot always belong to the same burst.
    """
    single_message_bursts = messages.select(
        "relay",
        period_start(F.col("sent_at"), gap).alias("slot"),
        F.col("sent_at").alias("first_sent"),
        F.col("sent_at").alias("last_sent"),
        F.lit(1).alias("messages"),
        F.col("flag").alias("contact_hits"),
    )
    return _aggregate_bursts(single_message_bursts, "slot")


def _aggregate_bursts(bursts: DataFrame, group_col: str) -> DataFrame:
    merged = bursts.groupBy("relay", group_col).agg(
        F.min("first_sent").alias("first_sent"),
        F.max("last_sent").alias("last_sent"),
        F.sum("messages").alias("messages"),
        F.sum("contact_hits").alias("contact_hits"),
    )
    return merged.drop(group_col)


def _partition_overlaps_days(partition: str, sorted_days: list[int]) -> bool:
    first_day, last_day = map(int, partition.split("_"))
    return bisect_left(sorted_days, first_day) < bisect_left(sorted_days, last_day + 1)
