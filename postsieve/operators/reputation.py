"""Reputation of relays, subnets and contact numbers, defined as the label of the latest mail they appear in.

The latest label takes precedence over the majority label because addresses can be reassigned.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsieve.functions.labels import HAM, SPAM, UNKNOWN
from postsieve.functions.rules import (
    contact_flag,
    extract_contact_numbers,
    extract_relay_address,
    subnet,
    trust,
)
from postsieve.operators.joins import Lookup
from postsieve.operators.ordering import aggregate_preceding_rows
from postsieve.sources.scratch import checkpoint


def with_relay(mails: DataFrame) -> DataFrame:
    """Replace `text` with the extracted `relay`, which is null if the mail has no relay address."""
    # Using a generator stops Spark from inlining the regex into every downstream filter on `relay`.
    relay = F.explode(F.array(extract_relay_address(F.col("text"))))
    return mails.withColumn("relay", relay).drop("text")


def with_rule_inputs(mails: DataFrame) -> DataFrame:
    """Add the contact `flag` and the `relay`."""
    return mails.withColumns(
        {
            "flag": contact_flag(F.col("text")),
            "relay": extract_relay_address(F.col("text")),
        }
    )


def fit_reputation(mails: DataFrame) -> DataFrame:
    """Aggregate labelled mails by non-null relay into relay, label, last_mail_id, spam_mails and ham_mails."""
    return (
        mails.filter(F.col("relay").isNotNull() & F.col("label").isNotNull())
        .groupBy("relay")
        .agg(
            F.max_by("label", "mail_id").alias("label"),
            F.max("mail_id").alias("last_mail_id"),
            F.count_if(F.col("label") == SPAM).alias("spam_mails"),
            F.count_if(F.col("label") == HAM).alias("ham_mails"),
        )
    )


def build_reputation_lookup(reputation: DataFrame) -> Lookup:
    """Build a lookup table from `relay` to `reputation`."""
    return Lookup.of(
        reputation.select("relay", F.col("label").alias("reputation")), "relay"
    )


def with_trust_vote(mails: DataFrame, reputation_lookup: Lookup) -> DataFrame:
    """Add `trust`: +1 for a ham relay, -1 for a spam relay, 0 for a missing or unknown one."""
    return reputation_lookup.attach(mails).select(
        *mails.columns, trust(F.col("reputation")).alias("trust")
    )


def predict_by_relay(mails: DataFrame, reputation_lookup: Lookup) -> DataFrame:
    """Add `prediction`: the relay's label, or -1 for a missing or unknown relay."""
    return reputation_lookup.attach(mails).select(
        *mails.columns, F.coalesce("reputation", F.lit(UNKNOWN)).alias("prediction")
    )


def predict_with_subnets(mails: DataFrame, reputation: DataFrame) -> DataFrame:
    """Add `prediction` and its `basis`: 'relay' if the relay is known, falling back to 'subnet', then 'none'."""
    relays = Lookup.of(
        reputation.select("relay", F.col("label").alias("by_relay"), "last_mail_id"),
        "relay",
    )
    subnets = relays.table.groupBy(subnet(F.col("relay")).alias("subnet"))
    subnets = Lookup.of(
        subnets.agg(F.max_by("by_relay", "last_mail_id").alias("by_subnet")), "subnet"
    )
    joined = subnets.attach(
        relays.select("by_relay")
        .attach(mails)
        .withColumn("subnet", subnet(F.col("relay")))
    )
    basis = F.when(F.col("by_relay").isNotNull(), "relay").when(
        F.col("by_subnet").isNotNull(), "subnet"
    )
    prediction = F.coalesce("by_relay", "by_subnet", F.lit(UNKNOWN))
    return joined.select(
        *mails.columns,
        basis.otherwise("none").alias("basis"),
        prediction.alias("prediction")
    )


def with_leave_one_out_vote(train: DataFrame) -> DataFrame:
    """Add `trust` to each labelled mail, computed from all other mails. `train` is read three times.

    A relay's reputation depends only on its latest mail, so only that mail needs the second-latest label.
    """
    latest = Lookup.of(
        fit_reputation(train).select(
            "relay", F.col("label").alias("latest"), "last_mail_id"
        ),
        "relay",
    )
    joined = latest.attach(train)
    is_latest = F.col("mail_id") == F.col("last_mail_id")
    joined = build_reputation_lookup(fit_reputation(joined.filter(~is_latest))).attach(
        joined
    )
    leave_one_out_label = F.when(is_latest, F.col("reputation")).otherwise(
        F.col("latest")
    )
    return joined.select(*train.columns, trust(leave_one_out_label).alias("trust"))


def backtest(mails: DataFrame) -> DataFrame:
    """Classify each labelled mail using only its relay's earlier mails, adding `earlier_mails` and `prediction`."""
    mails = checkpoint(mails)
    with_history = aggregate_preceding_rows(
        mails.filter(F.col("relay").isNotNull()),
        by=["relay"],
        order=["mail_id"],
        earlier_mails=(F.sum, F.lit(1)),
        last_spam=(F.max, F.when(F.col("label") == SPAM, F.col("mail_id"))),
        last_mail=(F.max, F.col("mail_id")),
    ).unionByName(mails.filter(F.col("relay").isNull()), allowMissingColumns=True)
    prediction = F.when(F.col("last_mail").isNull(), UNKNOWN).when(
        F.col("last_spam") == F.col("last_mail"), SPAM
    )
    earlier_mails = F.coalesce("earlier_mails", F.lit(0)).alias("earlier_mails")
    return with_history.select(
        *mails.columns, earlier_mails, prediction.otherwise(HAM).alias("prediction")
    )


def classify_upsert_outcomes(reputation: DataFrame, changes: DataFrame) -> DataFrame:
    """Return relay, old_label, label and outcome by comparing current labels with the `before` labels in `changes`."""
    before = F.col("before")
    label = F.col("label")
    is_untouched = F.col("upserted").isNull()
    joined = reputation.join(
        changes.select("relay", before, F.lit(True).alias("upserted")), "relay", "left"
    )
    outcome = (
        F.when(is_untouched, "untouched")
        .when(before.isNull(), "inserted")
        .when(before == label, "confirmed")
    )
    old_label = F.when(is_untouched, label).otherwise(before)
    return joined.select(
        "relay",
        old_label.alias("old_label"),
        label,
        outcome.otherwise("flipped").alias("outcome"),
    )


def fit_contact_reputation(mails: DataFrame) -> DataFrame:
    """Aggregate labelled mails by the contact numbers in `text` into contact, label, spam_mails, ham_mails and mailboxes."""
    return (
        mails.withColumn("contact", F.explode(extract_contact_numbers(F.col("text"))))
        .groupBy("contact")
        .agg(
            F.max_by("label", "mail_id").alias("label"),
            F.count_if(F.col("label") == SPAM).alias("spam_mails"),
            F.count_if(F.col("label") == HAM).alias("ham_mails"),
            F.count_distinct("mailbox_id").alias("mailboxes"),
        )
    )
