"""Per-term statistics of labelled mail, from which the vocabulary and the Bayes models are derived."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postsieve.functions.labels import HAM, SPAM
from postsieve.operators.bags import get_mail_columns
from postsieve.operators.joins import Lookup

# Minimum corpus frequency for a term to be included in the vocabulary.
MIN_COUNT = 3


class MissingClassError(ValueError):
    """Raised when the training data contains no spam or no ham."""


@dataclass(frozen=True)
class ClassSizes:
    """The number of mails in each class; fractional when mails have soft labels."""

    spam: float
    ham: float

    @property
    def total(self) -> float:
        return self.spam + self.ham

    @property
    def has_both(self) -> bool:
        return self.spam > 0 and self.ham > 0

    def require_both(self) -> None:
        if not self.has_both:
            raise MissingClassError(
                f"training needs both classes, but got {self.spam} spam and {self.ham} ham mails"
            )

    def __add__(self, other: "ClassSizes") -> "ClassSizes":
        return ClassSizes(self.spam + other.spam, self.ham + other.ham)

    def columns(self) -> list[Column]:
        return [
            F.lit(self.spam).cast("bigint").alias("spam_mails"),
            F.lit(self.ham).cast("bigint").alias("ham_mails"),
        ]


@dataclass(frozen=True)
class TermStats:
    """Per-term counts for one set of labelled mails, stored as columns of the `terms` table.

    Several sets can share a table, each with its own `suffix` on the column names.
    """

    terms: Lookup
    sizes: ClassSizes
    suffix: str = ""

    @property
    def spam_count(self) -> Column:
        """Number of occurrences in spam."""
        return F.col(f"spam_count{self.suffix}")

    @property
    def ham_count(self) -> Column:
        """Number of occurrences in ham."""
        return F.col(f"ham_count{self.suffix}")

    @property
    def cf(self) -> Column:
        """Corpus frequency: the total number of occurrences."""
        return self.spam_count + self.ham_count

    @property
    def df(self) -> Column:
        """Document frequency: the number of mails containing the term."""
        return F.col(f"df{self.suffix}")

    def idf(self, min_count: int = MIN_COUNT) -> Column:
        """Return the unsmoothed IDF, ln(mails / df), or null for a term too rare for the vocabulary."""
        return F.when(
            self.cf >= max(min_count, 1),
            F.log(F.try_divide(F.lit(self.sizes.total), self.df)),
        )


def count_terms(bags: DataFrame) -> TermStats:
    """Count terms and class sizes over the bags whose `label` is not null, in one pass."""
    return _count(bags, {"": F.lit(True)})[0]


def count_terms_in_subsets(
    bags: DataFrame, subsets: Sequence[Column]
) -> list[TermStats]:
    """Like `count_terms`, but for several possibly overlapping subsets of the mail, still in one pass."""
    return _count(bags, {f"_{index}": subset for index, subset in enumerate(subsets)})


def _count(bags: DataFrame, subsets: dict[str, Column]) -> list[TermStats]:
    labels = [
        F.when(subset, F.col("label")).alias(f"label{suffix}")
        for suffix, subset in subsets.items()
    ]
    rows = bags.filter(F.col("label").isNotNull()).select(*labels, "bag")
    rows = rows.select(
        *get_mail_columns(rows), F.posexplode_outer("bag").alias("place", "entry")
    )

    # Count each mail once: on its first term, or on the null term if its bag is empty.
    is_first_term = F.coalesce("place", F.lit(0)) == 0
    count_aggs, class_size_aggs = [], {}
    for suffix in subsets:
        label = F.col(f"label{suffix}")
        for name, value in (("spam", SPAM), ("ham", HAM)):
            count_aggs.append(
                F.sum(F.when(label == value, F.col("entry.n")).otherwise(0)).alias(
                    f"{name}_count{suffix}"
                )
            )
            count_aggs.append(
                F.count_if(is_first_term & (label == value)).alias(f"{name}{suffix}")
            )
            class_size_aggs[f"{name}{suffix}"] = F.sum(f"{name}{suffix}")
        count_aggs.append(F.count(label).alias(f"df{suffix}"))

    term_counts = rows.groupBy(F.col("entry.term").alias("term")).agg(*count_aggs)
    term_counts = Lookup.of(
        term_counts, "term", terms=F.count("term"), **class_size_aggs
    )
    totals = term_counts.totals
    terms = term_counts.select(
        *(
            name
            for name in term_counts.table.columns
            if name != "term" and name not in class_size_aggs
        )
    )
    terms = replace(
        terms, table=terms.table.filter(F.col("term").isNotNull()), rows=totals["terms"]
    )
    return [
        TermStats(terms, ClassSizes(totals[f"spam{s}"] or 0, totals[f"ham{s}"] or 0), s)
        for s in subsets
    ]


def add_counts(first: DataFrame, second: DataFrame, key: str = "term") -> DataFrame:
    """Merge two count tables by summing their columns per `key`."""
    sums = (F.sum(name).alias(name) for name in first.columns if name != key)
    return first.unionByName(second).groupBy(key).agg(*sums)
