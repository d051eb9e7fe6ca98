"""Pipeline stages for the contact and relay rules, used as stacking features or to override a text classifier.

The rules operate on the raw email text.
"""

from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.param import TypeConverters
from pyspark.ml.param.shared import (
    HasInputCol,
    HasLabelCol,
    HasOutputCol,
    HasPredictionCol,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postsieve.functions.labels import HAM, SPAM
from postsieve.functions.rules import contact_flag, trust
from postsieve.ml.base import Stage, TableStage, extended, label_in, named, parameter
from postsieve.operators.joins import Lookup
from postsieve.operators.reputation import with_relay
from postsieve.sources.scratch import checkpoint, scratch_scope

_VOTE_DEFAULTS = {
    "inputCol": "text",
    "outputCol": "trust",
    "orderCol": "mail_id",
    "withoutSelf": False,
}


class ContactFlagger(Stage, Transformer, HasInputCol, HasOutputCol):
    """Add a flag column: 1 if the text advertises a messenger contact number, otherwise 0 (including null text)."""

    strict = parameter(
        "strict", "allow no white space around the colon", TypeConverters.toBoolean
    )
    defaults = {"inputCol": "text", "outputCol": "flag", "strict": False}

    def _transform(self, dataset: DataFrame) -> DataFrame:
        flag = contact_flag(named(self.getInputCol()), self.getOrDefault("strict"))
        return dataset.withColumn(self.getOutputCol(), flag)


class _VoteParams(HasInputCol, HasOutputCol):
    orderCol = parameter(
        "orderCol",
        "column whose larger values mark later mail",
        TypeConverters.toString,
    )
    withoutSelf = parameter(
        "withoutSelf",
        "judge a training mail by the others alone",
        TypeConverters.toBoolean,
    )


class RelayReputation(Stage, Estimator, _VoteParams, HasLabelCol):
    """Learn each relay's label from its latest labelled email, breaking ties in favour of spam.

    Set `withoutSelf` (leave-one-out) if a downstream stage trains on the votes. Otherwise each relay's latest email
    leaks its own label into its vote, and the downstream stage overfits to the rule.
    """

    defaults = _VOTE_DEFAULTS

    @scratch_scope()
    def _fit(self, dataset: DataFrame) -> "RelayReputationModel":
        order = named(self.getOrDefault("orderCol")).alias("order")
        text = named(self.getInputCol()).alias("text")
        mails = dataset.select(
            order, text, label_in(dataset, self.getLabelCol())
        ).dropna(subset="label")
        mails = mails.select(
            "text",
            F.struct("order", "label", _mail_fingerprint().alias("identity")).alias(
                "mail"
            ),
        )
        mails = checkpoint(with_relay(mails).dropna(subset="relay"))

        max_mail = F.max("mail")
        latest = mails.groupBy("relay").agg(
            max_mail["label"].alias("label"), max_mail["identity"].alias("decider")
        )
        latest = Lookup.of(latest, "relay")
        earlier = latest.attach(mails, "inner").filter(
            F.col("mail.identity") != F.col("decider")
        )
        relays = latest.table.join(
            earlier.groupBy("relay").agg(max_mail["label"].alias("runner_up")),
            "relay",
            "left",
        )
        return self._copyValues(RelayReputationModel({"relays": checkpoint(relays)}))


class RelayReputationModel(TableStage, Model, _VoteParams):
    """Add a vote column: +1 for a ham relay, -1 for a spam relay and 0 for a missing or unknown relay.

    The `relays` table can be any size. With `withoutSelf`, the email that determined a relay's label is identified by
    a hash of its order value and text, and its vote comes from the relay's previous email instead.
    """

    defaults = _VOTE_DEFAULTS

    def _transform(self, dataset: DataFrame) -> DataFrame:
        relays = self.prepared(
            "relays", lambda: Lookup.of(self.tables["relays"], "relay")
        )
        inputs, fingerprint = {"text": self.getInputCol()}, F.lit(None).cast("bigint")
        if self.getOrDefault("withoutSelf"):
            inputs["order"], fingerprint = (
                self.getOrDefault("orderCol"),
                _mail_fingerprint(),
            )

        def add_vote(mails: DataFrame) -> DataFrame:
            label = F.when(
                F.col("identity") == F.col("decider"), F.col("runner_up")
            ).otherwise(F.col("label"))
            return relays.attach(
                with_relay(mails.withColumn("identity", fingerprint))
            ).withColumn("trust", trust(label))

        return extended(dataset, inputs, {"trust": self.getOutputCol()}, add_vote)


class RuleCascade(Stage, Transformer, HasInputCol, HasPredictionCol):
    """Predict from the relay vote if non-zero, then the contact flag if set, falling back to the input prediction.

    The reason column records which step applied: 'relay', 'contact' or 'text'. A null vote or flag is ignored.
    """

    trustCol = parameter(
        "trustCol", "column with the relay's vote", TypeConverters.toString
    )
    flagCol = parameter(
        "flagCol", "column with the contact flag", TypeConverters.toString
    )
    reasonCol = parameter(
        "reasonCol", "column for the step that decided", TypeConverters.toString
    )
    defaults = {
        "inputCol": "text_prediction",
        "trustCol": "trust",
        "flagCol": "flag",
        "reasonCol": "decided_by",
    }

    def _transform(self, dataset: DataFrame) -> DataFrame:
        vote = named(self.getOrDefault("trustCol"))
        is_flagged = named(self.getOrDefault("flagCol")) == 1
        reason = (
            F.when(vote != 0, "relay").when(is_flagged, "contact").otherwise("text")
        )
        rule_prediction = F.when(vote > 0, HAM).when((vote < 0) | is_flagged, SPAM)
        prediction = F.coalesce(rule_prediction, named(self.getInputCol())).cast(
            "double"
        )
        return dataset.withColumns(
            {
                self.getOrDefault("reasonCol"): reason,
                self.getPredictionCol(): prediction,
            }
        )


def _mail_fingerprint() -> Column:
    return F.xxhash64("order", "text")
