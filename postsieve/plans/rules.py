"""Queries for the contact number and relay reputation rules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postsieve.functions import rules
from postsieve.functions.labels import SPAM, UNKNOWN
from postsieve.jobs.rules import (
    evaluate_contact_rule,
    false_alarms,
    score_by_reputation,
    find_strict_contact_hits,
)
from postsieve.jobs.training import train_text_filter
from postsieve.jobs.updates import read_reputation_with_outcomes, upsert_reputation
from postsieve.operators import reputation
from postsieve.operators.evaluation import build_summary_table
from postsieve.operators.joins import Lookup
from postsieve.operators.rings import find_rings
from postsieve.plans.shared import load_labeled_texts, texts
from postsieve.sources.scratch import create_scratch_folder
from postsieve.sources.store import Store
from postsieve.sources.tables import Corpus


def contact_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Flag dev mails that contain a contact number, using both the whitespace-tolerant and the strict pattern."""
    text = F.col("text")
    flags = rules.contact_flag(text).alias("flag"), rules.contact_flag(
        text, strict=True
    ).alias("strict_flag")
    return Corpus(spark, folder).mail("dev").select("mail_id", *flags)


def contact_rule_false_alarms(spark: SparkSession, folder: str) -> DataFrame:
    """Return the strict contact rule's false positives on dev mail, with the matched text."""
    return false_alarms(find_strict_contact_hits(Corpus(spark, folder).labeled("dev")))


def contact_rule_precision(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the strict contact rule's precision on dev mail and write its false positives."""
    return evaluate_contact_rule(
        Corpus(spark, folder).labeled("dev"),
        create_scratch_folder(spark, "contact-rule"),
    )


def contact_reputation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the reputation of every contact number found in labelled train mail."""
    return reputation.fit_contact_reputation(Corpus(spark, folder).labeled("train"))


def ip_reputation_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Return each relay's latest label in train mail, with its spam and ham counts."""
    return reputation.fit_reputation(
        reputation.with_relay(load_labeled_texts(Corpus(spark, folder), "train"))
    )


def known_relays(spark: SparkSession, folder: str) -> Lookup:
    """Build a relay reputation lookup from train mail."""
    return reputation.build_reputation_lookup(ip_reputation_fit(spark, folder))


def ip_reputation_vote(spark: SparkSession, folder: str) -> DataFrame:
    """Add a trust vote to every dev mail based on its relay's reputation."""
    return reputation.with_trust_vote(
        reputation.with_relay(texts(Corpus(spark, folder), "dev")),
        known_relays(spark, folder),
    )


def ip_reputation_predict(spark: SparkSession, folder: str) -> DataFrame:
    """Classify test mail by relay reputation, predicting -1 when no reputation is available."""
    return reputation.predict_by_relay(
        reputation.with_relay(texts(Corpus(spark, folder), "test")),
        known_relays(spark, folder),
    )


def subnet_reputation_predict(spark: SparkSession, folder: str) -> DataFrame:
    """Classify test mail by relay reputation, falling back to subnet reputation for unseen relays."""
    mails = reputation.with_relay(texts(Corpus(spark, folder), "test"))
    return reputation.predict_with_subnets(mails, ip_reputation_fit(spark, folder))


def ip_rule_precision(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the coverage and precision of the relay reputation rule on labelled dev mail."""
    dev_mails = reputation.with_relay(load_labeled_texts(Corpus(spark, folder), "dev"))
    correct = F.count_if(F.col("prediction") == F.col("label"))
    hits = F.count_if(F.col("prediction") != UNKNOWN)
    metrics = {
        "correct": correct,
        "hits": hits,
        "mails": F.count("*"),
        "hit_precision": F.try_divide(correct, hits),
    }
    return build_summary_table(
        reputation.predict_by_relay(dev_mails, known_relays(spark, folder)), [metrics]
    )


def ip_reputation_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert raw_mail into the reputation table built from train_mail, recording the outcome for each relay."""
    return read_reputation_with_outcomes(_build_upserted_store(Corpus(spark, folder)))


def stored_reputation_predict(spark: SparkSession, folder: str) -> DataFrame:
    """Classify test mail using the upserted reputation table, reading only the buckets that contain its relays."""
    corpus = Corpus(spark, folder)
    return score_by_reputation(
        corpus.mail("test"),
        _build_upserted_store(corpus).path,
        create_scratch_folder(spark, "by-relay"),
    )


def ip_reputation_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Replay train mail in order, classifying each mail using only earlier mail from the same relay."""
    predictions = reputation.backtest(
        reputation.with_relay(load_labeled_texts(Corpus(spark, folder), "train"))
    )
    return predictions.select(
        "mail_id", "relay", "label", "earlier_mails", "prediction"
    )


def rule_cascade(spark: SparkSession, folder: str) -> DataFrame:
    """Classify dev mail by relay reputation, falling back to the contact rule and then to the text classifier."""
    corpus = Corpus(spark, folder)
    mails = known_relays(spark, folder).attach(
        reputation.with_rule_inputs(corpus.mail("dev"))
    )
    decided_by = (
        F.when(F.col("reputation").isNotNull(), "relay")
        .when(F.col("flag") == 1, "contact")
        .otherwise("text")
    )
    rule_prediction = F.coalesce("reputation", F.when(F.col("flag") == 1, SPAM))
    # Null out the text where a rule already applies to avoid unnecessary word segmentation.
    undecided_text = F.when(rule_prediction.isNull(), F.col("text")).alias("text")
    classifier_input = mails.select(
        "mail_id",
        "label",
        decided_by.alias("decided_by"),
        rule_prediction.alias("by_rule"),
        undecided_text,
    )
    predictions = train_text_filter(corpus).classify(classifier_input)
    return predictions.select(
        "mail_id",
        "label",
        "decided_by",
        F.coalesce("by_rule", "prediction").alias("prediction"),
    )


def spam_rings(spark: SparkSession, folder: str) -> DataFrame:
    """Group train spam's relays and contact numbers into rings (connected components) that can be blocked together."""
    return find_rings(Corpus(spark, folder).labeled("train"))


def _build_upserted_store(corpus: Corpus) -> Store:
    store = Store(corpus.spark, create_scratch_folder(corpus.spark, "reputation"))
    upsert_reputation(store, "train_mail", corpus.labeled("train"))
    upsert_reputation(store, "raw_mail", corpus.labeled("raw"))
    return store
