"""Jobs that publish rule-based predictions, their false positives and a blocklist for mail gateways."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsieve.functions.labels import HAM, SPAM
from postsieve.functions.rules import contact_flag, extract_first_strict_contact
from postsieve.jobs.updates import get_reputation_table
from postsieve.operators.reputation import fit_reputation, predict_by_relay, with_relay
from postsieve.operators.sketches import Blocklist
from postsieve.sources.models import save_blocklist
from postsieve.sources.scratch import checkpoint
from postsieve.sources.store import Store


def find_strict_contact_hits(mails: DataFrame) -> DataFrame:
    """Return mail_id, label and text (ham only) of the mails that the strict contact rule would block."""
    hits = mails.filter(contact_flag(F.col("text"), strict=True) == 1)
    return hits.select(
        "mail_id", "label", F.when(F.col("label") == HAM, F.col("text")).alias("text")
    )


def false_alarms(hits: DataFrame) -> DataFrame:
    """Return mail_id, first_match and text of the false positives, i.e. the hits labeled as ham."""
    ham_hits = hits.filter(F.col("label") == HAM)
    return ham_hits.select(
        "mail_id",
        extract_first_strict_contact(F.col("text")).alias("first_match"),
        "text",
    )


def evaluate_contact_rule(mails: DataFrame, output: str) -> DataFrame:
    """Publish the strict rule's false positives as `false_alarms`, and return spam_hits, hits and hit_precision."""
    hits = checkpoint(find_strict_contact_hits(mails))
    store = Store(mails.sparkSession, output)
    store.put("false_alarms", false_alarms(hits))
    store.commit()
    counts = hits.agg(
        F.count_if(F.col("label") == SPAM).alias("spam_hits"),
        F.count("*").alias("hits"),
    )
    return counts.withColumn("hit_precision", F.try_divide("spam_hits", "hits"))


def publish_blocklist(mails: DataFrame, output: str) -> Store:
    """Publish a blocklist of the relays whose latest labeled mail is spam. Read it back with `load_blocklist`."""
    store = Store(mails.sparkSession, output)
    save_blocklist(
        store,
        Blocklist.build(
            fit_reputation(with_relay(mails)).filter(F.col("label") == SPAM)
        ),
    )
    store.commit()
    return store


def score_by_reputation(
    mails: DataFrame, reputation_path: str, output: str
) -> DataFrame:
    """Score mail against the reputation table in the store at `reputation_path`.

    Publishes and returns `predictions`: mail_id, relay, prediction. The prediction is -1 for a missing or unknown relay.
    Cost scales with the input mail: each distinct relay is looked up once, and only in its own bucket.
    """
    reputation_store = Store(mails.sparkSession, reputation_path)
    output_store = Store(mails.sparkSession, output)
    mail_relays = checkpoint(with_relay(mails.select("mail_id", "text")))
    known_relays = (
        get_reputation_table(reputation_store)
        .fetch(mail_relays)
        .select(F.col("label").alias("reputation"))
    )
    predictions = output_store.put(
        "predictions", predict_by_relay(mail_relays, known_relays)
    )
    output_store.commit(
        reputation=reputation_path, reputation_version=reputation_store.version
    )
    return predictions
