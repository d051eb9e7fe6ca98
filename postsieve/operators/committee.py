"""An ensemble of classifiers, each trained on one group of emails, whose outputs are used as stacking features.

All models share their passes over the data, regardless of the number of groups: one pass counts terms for every group,
each gradient descent iteration updates every logistic regression, and one pass scores all emails with all models.
"""

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsieve.functions.labels import label_from_score
from postsieve.operators.bags import get_mail_columns
from postsieve.operators.features import Vocabulary
from postsieve.operators.log_odds import (
    fit_log_odds,
    zero_stop_word_weights,
    mark_stop_words,
)
from postsieve.operators.logistic import Descent, run_gradient_descent, to_linear_models
from postsieve.operators.naive_bayes import fit_per_subset
from postsieve.operators.scoring import LinearModel, score
from postsieve.operators.term_stats import count_terms_in_subsets

NUM_GROUPS = 10
MODEL_KINDS = ("log_odds", "naive_bayes", "logistic")


@dataclass(frozen=True)
class Committee:
    """Models keyed by <kind>_<group>, ordered by group and then kind. They are None for a group missing either class."""

    members: Mapping[str, LinearModel | None]

    @classmethod
    def fit(
        cls, bags: DataFrame, stop_words: DataFrame, groups: int = NUM_GROUPS
    ) -> "Committee":
        """Fit each model kind on each group of the labelled `bags`, split by mail_id modulo `groups`. Reads `bags` twice.

        The log-odds models ignore stop words. The other two kinds keep them and use the global vocabulary and IDF.
        """
        if groups < 1:
            raise ValueError("a committee needs at least one group")
        bags = bags.withColumn("fold", F.pmod("mail_id", F.lit(groups)).cast("int"))
        overall, *per_group = count_terms_in_subsets(
            bags, [F.lit(True), *(F.col("fold") == n for n in range(groups))]
        )
        members = dict.fromkeys(
            f"{kind}_{group}" for group in range(groups) for kind in MODEL_KINDS
        )
        marked_terms = mark_stop_words(overall, stop_words).terms
        trainable = {
            group: replace(stats, terms=marked_terms)
            for group, stats in enumerate(per_group)
            if stats.sizes.has_both
        }
        if not trainable:
            return cls(members)

        vocabulary = Vocabulary.fit(overall)
        (idf,) = vocabulary.vectors(vocabulary.terms, F.col("idf"))
        initial_states = [
            Descent.start(
                idf, trainable[g].sizes.total, held_out=[*set(range(groups)) - {g}]
            )
            for g in trainable
        ]
        log_odds = [
            zero_stop_word_weights(fit_log_odds(stats)) for stats in trainable.values()
        ]
        bayes = [
            model.linear
            for model in fit_per_subset(list(trainable.values()), overall.idf())
        ]
        logistic = to_linear_models(
            vocabulary, run_gradient_descent(bags, vocabulary, initial_states)
        )
        for kind, models in zip(MODEL_KINDS, (log_odds, bayes, logistic)):
            members |= {
                f"{kind}_{group}": model for group, model in zip(trainable, models)
            }
        return cls(members)

    def margins(self, bags: DataFrame) -> DataFrame:
        """Replace `bag` with one score column per member. Unfitted members score 0."""
        fitted = {name: model for name, model in self.members.items() if model}
        scored = score(bags, **fitted) if fitted else bags
        score_cols = (
            name if name in fitted else F.lit(0.0).alias(name) for name in self.members
        )
        return scored.select(*get_mail_columns(bags), *score_cols)

    def verdicts(self, bags: DataFrame) -> DataFrame:
        """Replace `bag` with one 0/1 prediction column per member. Unfitted members always predict ham."""
        return self.margins(bags).withColumns(
            {name: label_from_score(F.col(name)) for name in self.members}
        )
