"""Score mail with linear models, the common form of log-odds, naive Bayes and logistic regression."""

from collections import defaultdict
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postsieve.functions.labels import snap_to_zero, label_from_score
from postsieve.operators.bags import join_bag_terms, get_mail_columns, explode_bags
from postsieve.operators.joins import Lookup

TF_MODES = ("count", "rate", "binary")


def validate_tf_mode(tf_mode: str) -> None:
    if tf_mode not in TF_MODES:
        raise ValueError(
            f"unknown term weighting {tf_mode!r}; choose one of {', '.join(TF_MODES)}"
        )


@dataclass(frozen=True)
class LinearModel:
    """A model that scores a mail as `bias` plus the sum of term frequency times `weight` over its terms.

    `weight` is an expression over the `terms` table. If it is null or the term is not in the table,
    `unseen_weight` applies; if that is None the term is ignored. Term frequency is the term's
    'count' in the mail, its 'rate' among the terms not ignored, or 1 ('binary').
    """

    terms: Lookup
    weight: Column
    bias: float = 0.0
    tf_mode: str = "count"
    unseen_weight: float | None = None
    zero_tolerance: float = 0.0
    _tables: dict[str, Lookup] = field(default_factory=dict, init=False, compare=False)

    def __post_init__(self):
        validate_tf_mode(self.tf_mode)

    def weights_as(self, name: str) -> Lookup:
        """Return a lookup of term to weight, aliased as `name`. Memoized so that a stream broadcasts it only once."""
        if name not in self._tables:
            self._tables[name] = self.terms.select(self.weight.alias(name))
        return self._tables[name]


def score(bags: DataFrame, **models: LinearModel) -> DataFrame:
    """Replace `bag` with one score column per model, in a single pass over the mail.

    Each mail's terms are aggregated map-side, so only one row per mail is shuffled.
    """
    term_rows = explode_bags(bags, keep_empty=True)
    for lookup in _build_weight_lookups(models):
        term_rows = lookup.attach(term_rows)
    score_cols = (
        _score_from_term_rows(name, model).alias(name) for name, model in models.items()
    )
    return term_rows.groupBy(*get_mail_columns(bags)).agg(*score_cols)


def score_rowwise(bags: DataFrame, **models: LinearModel) -> DataFrame:
    """Like `score`, but row by row: duplicate rows are allowed and wide columns pass through without a shuffle.

    Suitable for a few models whose vocabulary is bounded by a lexicon. For an open vocabulary, use `score`.
    """
    lookup, *other_lookups = _build_weight_lookups(models)
    for other in other_lookups:
        joined = lookup.table.join(other.table, "term", "full")
        max_rows = lookup.rows + other.rows
        lookup = Lookup(
            joined,
            ("term",),
            max_rows,
            lookup.size_bytes + other.size_bytes + 8 * len(models) * max_rows,
        )
        if not lookup.is_small:
            lookup = Lookup.of(joined, "term")
    scores = F.struct(
        *(_score_from_bag(name, model).alias(name) for name, model in models.items())
    )
    # The generator stops Spark from inlining the whole expression into every downstream filter on a score.
    return join_bag_terms(bags, lookup, ["n", *models], "left").select(
        *get_mail_columns(bags), F.inline(F.array(scores))
    )


def classify(bags: DataFrame, model: LinearModel, name: str = "score") -> DataFrame:
    """Replace `bag` with the model's score, in the column `name`, and its `prediction`."""
    return score(bags, **{name: model}).withColumn(
        "prediction", label_from_score(F.col(name))
    )


def classify_rowwise(
    bags: DataFrame, model: LinearModel, name: str = "score"
) -> DataFrame:
    """Like `classify`, but using `score_rowwise`."""
    return score_rowwise(bags, **{name: model}).withColumn(
        "prediction", label_from_score(F.col(name))
    )


def _build_weight_lookups(models: dict[str, LinearModel]) -> list[Lookup]:
    """Return one lookup per distinct term table, with a weight column named after each model that uses it."""
    if len(models) == 1:
        return [model.weights_as(name) for name, model in models.items()]
    weights_by_table = defaultdict(list)
    for name, model in models.items():
        weights_by_table[model.terms].append(model.weight.alias(name))
    return [terms.select(*weights) for terms, weights in weights_by_table.items()]


def _score_from_term_rows(name: str, model: LinearModel) -> Column:
    weight = F.coalesce(name, F.when(F.col("term").isNotNull(), model.unseen_weight))
    weighted_sum = F.sum(weight if model.tf_mode == "binary" else weight * F.col("n"))
    if model.tf_mode == "rate":
        weighted_sum = weighted_sum / F.sum(F.when(weight.isNotNull(), F.col("n")))
    return snap_to_zero(
        F.coalesce(weighted_sum, F.lit(0.0)) + model.bias, model.zero_tolerance
    )


def _score_from_bag(name: str, model: LinearModel) -> Column:
    if model.tf_mode == "rate":
        raise ValueError(
            "a model that weights terms by their rate cannot be scored in place"
        )

    def add_term_score(acc: Column, entry: Column) -> Column:
        weight = F.coalesce(entry[name], F.lit(model.unseen_weight or 0.0))
        return acc + (weight if model.tf_mode == "binary" else weight * entry["n"])

    return F.aggregate(
        "bag",
        F.lit(model.bias),
        add_term_score,
        lambda acc: snap_to_zero(acc, model.zero_tolerance),
    )
