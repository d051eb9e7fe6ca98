"""Multinomial naive Bayes on TF-IDF values, with add-one smoothing of priors and likelihoods.

A term's TF-IDF sum in a class is its idf times its term frequency in that class, so the model can be
derived from the per-term statistics and training needs no second pass over the data.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postsieve.functions.labels import HAM, SPAM
from postsieve.operators.bags import (
    HASH_BUCKETS,
    join_bag_terms,
    explode_bags,
    total_term_count,
)
from postsieve.operators.count_matrix import build_count_matrix
from postsieve.operators.features import Vocabulary
from postsieve.operators.joins import Lookup
from postsieve.operators.scoring import LinearModel
from postsieve.operators.term_stats import ClassSizes, TermStats
from postsieve.operators.term_vectors import TermVector, totals


@dataclass(frozen=True)
class NaiveBayes:
    """A model defined by column expressions over the `terms` table. `idf` is null for out-of-vocabulary terms.

    `tf` and `denominators` are indexed by label. They hold the term's total frequency in the class
    and the class's TF-IDF total plus the vocabulary size, respectively.
    """

    terms: Lookup
    sizes: ClassSizes
    idf: Column
    tf: tuple[Column, Column]
    tf_mode: str = "count"
    vocabulary_size: int | None = None
    denominators: tuple[float, float] | None = None

    def log_prior(self, label: int) -> float:
        return math.log(
            ((self.sizes.spam if label == SPAM else self.sizes.ham) + 1)
            / (self.sizes.total + 2)
        )

    def log_likelihood(self, label: int) -> Column:
        return F.log(
            F.try_divide(self.tf[label] * self.idf + 1, F.lit(self.denominators[label]))
        )

    @property
    def linear(self) -> LinearModel:
        """The equivalent linear model, whose score is the log-odds of spam versus ham."""
        weight = self.idf * (self.log_likelihood(SPAM) - self.log_likelihood(HAM))
        return LinearModel(
            self.terms, weight, self.log_prior(SPAM) - self.log_prior(HAM), self.tf_mode
        )

    def parameters(self) -> DataFrame:
        """Return one row per vocabulary term and label, with columns term, label, log_prior and log_likelihood."""
        per_label = (
            F.struct(
                F.lit(label).alias("label"),
                F.lit(self.log_prior(label)).alias("log_prior"),
                self.log_likelihood(label).alias("log_likelihood"),
            )
            for label in (HAM, SPAM)
        )
        return self.terms.table.filter(self.idf.isNotNull()).select(
            "term", F.inline(F.array(*per_label))
        )


def fit_naive_bayes(stats: TermStats, idf: Column | None = None) -> NaiveBayes:
    """Fit a model on `stats`. By default, the vocabulary and IDF weights are also derived from `stats`."""
    stats.sizes.require_both()
    return _normalize(
        [_build_unnormalized_model(stats, stats.idf() if idf is None else idf)]
    )[0]


def fit_hashed(stats: TermStats, buckets: int = HASH_BUCKETS) -> NaiveBayes:
    """Fit on feature-hashed statistics. All non-empty buckets are kept, and smoothing also covers the empty ones."""
    model = fit_naive_bayes(stats, stats.idf(min_count=1))
    empty_buckets = buckets - model.vocabulary_size
    return replace(
        model,
        vocabulary_size=buckets,
        denominators=tuple(total + empty_buckets for total in model.denominators),
    )


def fit_per_subset(
    subsets: Sequence[TermStats], idf: Column | None = None
) -> list[NaiveBayes]:
    """Fit one model per subset, as in `fit_naive_bayes`. Subsets must share a term table and may lack a class."""
    return _normalize(
        [
            _build_unnormalized_model(stats, stats.idf() if idf is None else idf)
            for stats in subsets
        ]
    )


def fit_grid(
    bags: DataFrame, stats: TermStats, min_counts: Sequence[int]
) -> dict[tuple[int, str], NaiveBayes]:
    """Fit one model per minimum term count and TF mode, using one additional pass over the labelled `bags`."""
    stats.sizes.require_both()
    cf_lookup = stats.terms.select(stats.cf.alias("cf"))
    bags_with_cf = join_bag_terms(
        bags.select("label", "bag"), cf_lookup, ["term", "n", "cf"]
    )

    def count_vocabulary_tokens(min_count: int) -> Column:
        return total_term_count(F.filter("bag", lambda entry: entry["cf"] >= min_count))

    term_rows = explode_bags(
        bags_with_cf.withColumns(
            {
                f"total_{min_count}": count_vocabulary_tokens(min_count)
                for min_count in min_counts
            }
        )
    )
    tf_columns = {"count": F.col("n"), "binary": F.lit(1)}
    tf_columns |= {
        f"rate_{min_count}": F.try_divide("n", f"total_{min_count}")
        for min_count in min_counts
    }
    sums = (
        F.sum(F.when(F.col("label") == label, F.col(name)).otherwise(0)).alias(
            f"{class_name}_{name}"
        )
        for name in tf_columns
        for class_name, label in (("ham", HAM), ("spam", SPAM))
    )
    table = Lookup.of(
        term_rows.withColumns(tf_columns)
        .groupBy("term")
        .agg(*sums, F.count("*").alias("df")),
        "term",
    )

    unnormalized = {
        (min_count, mode): NaiveBayes(
            table,
            stats.sizes,
            stats.idf(min_count),
            (F.col(f"ham_{name}"), F.col(f"spam_{name}")),
            mode,
        )
        for min_count in min_counts
        for mode, name in (
            ("count", "count"),
            ("rate", f"rate_{min_count}"),
            ("binary", "binary"),
        )
    }
    return dict(zip(unnormalized, _normalize(list(unnormalized.values()))))


def fit_semi_supervised(
    stats: TermStats, unlabeled: DataFrame, iterations: int = 5
) -> LinearModel:
    """Retrain on the model's own soft labels (expectation maximisation), keeping the vocabulary and IDF fixed.

    In each iteration, an unlabelled mail with spam probability p contributes weight p to spam and
    1 - p to ham, in addition to the labelled mails summarised by `stats`.
    """
    stats.sizes.require_both()
    vocabulary = Vocabulary.fit(stats)
    idf, spam_counts, ham_counts = vocabulary.vectors(
        stats.terms, stats.idf(), stats.spam_count, stats.ham_count
    )

    def refit(
        soft_spam_counts, soft_ham_counts, sizes: ClassSizes
    ) -> tuple[TermVector, float]:
        spam = (spam_counts + soft_spam_counts) * idf + 1
        ham = (ham_counts + soft_ham_counts) * idf + 1
        spam_total, ham_total = totals([spam, ham])
        return idf * (np.log(spam / spam_total) - np.log(ham / ham_total)), math.log(
            (sizes.spam + 1) / (sizes.ham + 1)
        )

    weights, bias = refit(0, 0, stats.sizes)
    with build_count_matrix(
        unlabeled.withColumn("label", F.lit(0)), vocabulary
    ) as matrix:
        for _ in range(iterations):
            # With label 0 the residual is p, and under the negated model it is 1 - p.
            soft_counts, soft_sizes, _ = matrix.residual_sums(
                [weights, -weights], [bias, -bias], [(), ()]
            )
            weights, bias = refit(*soft_counts, stats.sizes + ClassSizes(*soft_sizes))
    return LinearModel(vocabulary.with_weights(weight=weights), F.col("weight"), bias)


def _build_unnormalized_model(stats: TermStats, idf: Column) -> NaiveBayes:
    return NaiveBayes(
        stats.terms, stats.sizes, idf, (stats.ham_count, stats.spam_count)
    )


def _normalize(unnormalized: list[NaiveBayes]) -> list[NaiveBayes]:
    """Compute vocabulary sizes and denominators in a single aggregation. The models must share a term table."""
    sums = (
        F.struct(F.count(m.idf), F.sum(m.tf[HAM] * m.idf), F.sum(m.tf[SPAM] * m.idf))
        for m in unnormalized
    )
    models = []
    for model, (size, *tfidf_totals) in zip(
        unnormalized, unnormalized[0].terms.table.agg(*sums).first()
    ):
        models.append(
            replace(
                model,
                vocabulary_size=size,
                denominators=tuple((total or 0.0) + size for total in tfidf_totals),
            )
        )
    return models
