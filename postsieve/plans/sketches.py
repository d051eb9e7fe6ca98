"""Approximate queries that use sketches to run in bounded memory."""

from pyspark.sql import DataFrame, SparkSession

from postsieve.jobs.rules import publish_blocklist
from postsieve.jobs.training import train_text_filter
from postsieve.jobs.updates import add_reach_sketches
from postsieve.operators import sketches
from postsieve.operators.reputation import with_relay
from postsieve.plans.shared import load_labeled_texts, texts
from postsieve.sources.models import load_blocklist
from postsieve.sources.scratch import create_scratch_folder
from postsieve.sources.store import Store
from postsieve.sources.tables import Corpus


def approx_relay_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each relay's message and mailbox counts in the feed from stored daily sketches."""
    store = Store(spark, create_scratch_folder(spark, "reach"))
    add_reach_sketches(store, Corpus(spark, folder).table("mail_feed"))
    return sketches.estimate_reach(store.read("reach"))


def approx_heavy_relays(spark: SparkSession, folder: str) -> DataFrame:
    """Find the heavy-hitter relays that send at least 0.2% of train spam or of train ham."""
    return sketches.find_heavy_hitter_relays(
        with_relay(load_labeled_texts(Corpus(spark, folder), "train"))
    )


def approx_score_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate log-odds score quantiles for each split to detect drift from the training data."""
    corpus = Corpus(spark, folder)
    return sketches.estimate_score_quantiles(
        train_text_filter(corpus).classify(corpus.splits()), "split"
    )


def approx_relay_blocklist(spark: SparkSession, folder: str) -> DataFrame:
    """Publish train mail's spam relays as a compact blocklist, then reload it and check test mail against it."""
    corpus = Corpus(spark, folder)
    store = publish_blocklist(
        corpus.labeled("train"), create_scratch_folder(spark, "blocklist")
    )
    return load_blocklist(store).check(with_relay(texts(corpus, "test")))
