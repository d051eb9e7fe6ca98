"""Build a labeled training table from user reports on live mail."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsieve.functions.labels import parse_label
from postsieve.operators.joins import Lookup
from postsieve.operators.reports import (
    to_summaries,
    merge_summaries,
    filter_valid_reports,
)
from postsieve.sources.arrivals import MESSAGES, REPORTS
from postsieve.sources.store import Store


def apply_reports(store: Store, reports: DataFrame, feed: DataFrame) -> None:
    """Upsert a batch of reports into the `verdicts` and `texts` tables in a single commit.

    Batches may overlap, be replayed or arrive out of order. Reports with an invalid label go to `bad_labels`,
    and those with a null message_id to `unaddressed`. Reports whose message is not in `feed` go to `unmatched`
    and are retried with every batch. Matching uses only the feed's ids; a message's text is read and stored
    once, when it first gets a verdict.
    """
    new_reports = REPORTS.unseen(store, reports).table
    REPORTS.record(store, new_reports.select("report_id", "reported_at"))
    has_label = parse_label(F.col("label")).isNotNull()
    has_message_id = F.col("message_id").isNotNull()
    store.append("bad_labels", new_reports.filter(~has_label))
    store.append("unaddressed", new_reports.filter(has_label & ~has_message_id))
    pending = new_reports.filter(has_label & has_message_id)
    if "unmatched" in store:
        pending = pending.unionByName(store.read("unmatched"))

    summaries = Lookup.of(
        merge_summaries(to_summaries(filter_valid_reports(pending)), "message_id"),
        "message_id",
    )
    reported_messages = _build_day_lookup(
        summaries.pick_from(feed.select("message_id", "received_at"))
    )
    with_match_flag = reported_messages.select(F.lit(True).alias("found")).attach(
        pending
    )
    store.put(
        "unmatched", with_match_flag.filter(F.col("found").isNull()).drop("found")
    )
    store.append("texts", _fetch_new_message_texts(store, reported_messages, feed))
    store.merge("verdicts", reported_messages.table, MESSAGES.day, _merge_by_message)
    store.commit()


def read_labeled_messages(store: Store) -> DataFrame:
    """Return the labeled messages.

    Columns: message_id, text, the latest report's label, report_id and reported_at, reports (count) and disputed.
    """
    spam_reports = F.col("spam_reports")
    ham_reports = F.col("ham_reports")
    labeled = store.read("texts").join(store.read("verdicts"), "message_id")
    return labeled.select(
        "message_id",
        "text",
        "latest.label",
        "latest.report_id",
        "latest.reported_at",
        (spam_reports + ham_reports).alias("reports"),
        ((spam_reports > 0) & (ham_reports > 0)).alias("disputed"),
    )


def _merge_by_message(summaries: DataFrame) -> DataFrame:
    return merge_summaries(summaries, "message_id", "received_at")


def _build_day_lookup(messages: DataFrame) -> Lookup:
    received_micros = F.unix_micros("received_at")
    return Lookup.of(
        messages,
        "message_id",
        days=F.collect_set(MESSAGES.day),
        first=F.min(received_micros),
        last=F.max(received_micros),
    )


def _fetch_new_message_texts(
    store: Store, reported_messages: Lookup, feed: DataFrame
) -> DataFrame:
    """Return message_id and text of reported messages with no verdict yet, reading only their time range of the feed."""
    new_messages = reported_messages
    if "verdicts" in store:
        existing_verdicts = store.read(
            "verdicts", reported_messages.totals["days"]
        ).join(reported_messages.select().join_side, "message_id", "semi")
        new_messages = _build_day_lookup(
            reported_messages.table.join(existing_verdicts, "message_id", "anti")
        )
    time_range = (
        F.timestamp_micros(F.lit(new_messages.totals[bound] or 0))
        for bound in ("first", "last")
    )
    return new_messages.select().pick_from(
        feed.filter(F.col("received_at").between(*time_range)).select(
            "message_id", "text"
        )
    )
