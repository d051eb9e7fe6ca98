"""Incrementally merge new labeled mail and reports into stored tables without reprocessing old mail.

Each update is a single atomic commit, so an interrupted job leaves either the old tables or the new ones.
Updates are idempotent by collection name: applying the same name again is a no-op.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsieve.operators.reputation import (
    fit_reputation,
    classify_upsert_outcomes,
    with_relay,
)
from postsieve.operators.segmentation import Segmenter
from postsieve.operators.sketches import build_daily_reach_sketches
from postsieve.operators.term_stats import ClassSizes, add_counts, count_terms
from postsieve.sources.buckets import BucketedTable
from postsieve.sources.models import save_term_stats, stored_class_sizes
from postsieve.sources.store import Store

log = logging.getLogger(__name__)


def add_to_term_stats(
    store: Store, collection: str, mails: DataFrame, segmenter: Segmenter
) -> None:
    """Add a labeled collection to the stored `term_counts`.

    Rare terms are stored too, since their combined count across collections may reach the vocabulary threshold.
    """
    if _is_applied(store, "term_counts", collection):
        return
    stage_term_counts(store, mails, segmenter)
    _commit_applied(store, "term_counts", collection)


def stage_term_counts(store: Store, mails: DataFrame, segmenter: Segmenter) -> None:
    """Add the term counts and class sizes of a batch of labeled mails to the stored counts."""
    stats = count_terms(segmenter.bags(mails.select("mail_id", "label", "text")))
    stage_count_changes(store, stats.terms.table, stats.sizes)


def stage_count_changes(
    store: Store, counts: DataFrame, class_sizes: ClassSizes
) -> None:
    """Add per-term deltas, which may be negative, to the stored counts. Terms whose counts reach zero are dropped."""
    if "term_counts" in store:
        counts = add_counts(store.read("term_counts"), counts)
    nonzero_counts = counts.filter(
        (F.col("spam_count") != 0) | (F.col("ham_count") != 0)
    )
    save_term_stats(store, nonzero_counts, stored_class_sizes(store) + class_sizes)


def upsert_reputation(store: Store, collection: str, mails: DataFrame) -> None:
    """Upsert relay labels from a newer labeled collection into the stored `reputation` table.

    The table has the columns relay and label and is bucketed by relay. It is never shuffled, and only buckets with a new
    or changed label are rewritten. `reputation_changes` lists the collection's relays with their prior label in `before`.
    """
    if _is_applied(store, "reputation", collection):
        return
    stage_reputation(store, mails)
    _commit_applied(store, "reputation", collection)


def get_reputation_table(store: Store) -> BucketedTable:
    return BucketedTable(store, "reputation", "relay", "label")


def stage_reputation(store: Store, mails: DataFrame) -> None:
    """Stage a relay reputation upsert from labeled mails, which must all be newer than those already applied."""
    get_reputation_table(store).upsert(
        fit_reputation(with_relay(mails)), "reputation_changes"
    )


def read_reputation_with_outcomes(store: Store) -> DataFrame:
    """Return relay, old_label, label and the outcome of the last upsert for every stored relay."""
    return classify_upsert_outcomes(
        store.read("reputation"), store.read("reputation_changes")
    )


def add_reach_sketches(store: Store, messages: DataFrame) -> None:
    """Merge deliveries into the `reach` table, which stores one pair of HyperLogLog sketches per relay and day.

    Sketches ignore duplicates, so adding the same deliveries again is idempotent.
    """

    def merge_sketches(sketches: DataFrame) -> DataFrame:
        union_aggs = (
            F.hll_union_agg(name).alias(name) for name in ("messages", "mailboxes")
        )
        return sketches.groupBy("relay", "day").agg(*union_aggs)

    store.merge(
        "reach",
        build_daily_reach_sketches(with_relay(messages)),
        F.col("day"),
        merge_sketches,
    )
    store.commit()


def _is_applied(store: Store, table: str, collection: str) -> bool:
    applied = collection in store.facts.get(f"{table}_collections", [])
    if applied:
        log.info("%s already holds the collection %s", table, collection)
    return applied


def _commit_applied(store: Store, table: str, collection: str) -> None:
    store.facts.setdefault(f"{table}_collections", []).append(collection)
    store.commit()
