"""The log-odds classifier.

Given Ns spam and Nh ham mails, and a term that occurs cs and ch times in them:

    llr(term)   = ln((cs / Ns) / (ch / Nh))
    score(mail) = ln(Ns / Nh) + the sum of llr over the mail's distinct terms

Zero counts are replaced by a small floor value. A term seen in only one class therefore tends to
dominate the score, and an unseen term contributes ln(Nh / Ns).
"""

import math
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postsieve.functions.labels import (
    HAM,
    SPAM,
    error_type,
    snap_to_zero,
    label_from_score,
)
from postsieve.operators.bags import join_bag_terms, get_mail_columns, explode_bags
from postsieve.operators.joins import Lookup
from postsieve.operators.scoring import LinearModel, classify_rowwise
from postsieve.operators.segmentation import Segmenter, stop_words
from postsieve.operators.term_stats import ClassSizes, TermStats, count_terms

# The substitute for zero counts, and the default number of top terms used to explain or classify a mail.
COUNT_FLOOR = 1e-30
TOP_TERMS = 15

SCORE_TOLERANCE = 1e-9
LLR_TOLERANCE = 1e-12


@dataclass(frozen=True)
class TextFilter:
    """A log-odds model with the segmenter that it was trained with."""

    segmenter: Segmenter
    model: LinearModel

    def classify(self, mails: DataFrame) -> DataFrame:
        """Replace `text` with `score` and `prediction`, without a shuffle."""
        return classify_rowwise(self.segmenter.bags(mails), self.model)


def llr(
    spam_count: Column,
    ham_count: Column,
    spam_mails,
    ham_mails,
    floor: float = COUNT_FLOOR,
) -> Column:
    """Return a term's spam log-likelihood ratio. Null counts are treated as zero; class sizes are numbers or columns."""

    def rate_per_mail(count: Column, class_size) -> Column:
        return F.try_divide(
            F.when(count > 0, count).otherwise(floor), F.lit(class_size)
        )

    return snap_to_zero(
        F.log(
            rate_per_mail(spam_count, spam_mails) / rate_per_mail(ham_count, ham_mails)
        ),
        LLR_TOLERANCE,
    )


def fit_log_odds(
    stats: TermStats, weighted: bool = False, floor: float = COUNT_FLOOR
) -> LinearModel:
    """Fit the classifier on `stats`. If `weighted`, each term is weighted by its frequency in the mail."""
    sizes = stats.sizes
    sizes.require_both()
    prior = math.log(sizes.spam / sizes.ham)
    return LinearModel(
        stats.terms,
        llr(stats.spam_count, stats.ham_count, sizes.spam, sizes.ham, floor),
        bias=prior,
        tf_mode="count" if weighted else "binary",
        unseen_weight=-prior if prior else 0.0,
        zero_tolerance=SCORE_TOLERANCE,
    )


def mark_stop_words(stats: TermStats, stop_list: DataFrame) -> TermStats:
    """Add `is_stop` to the term table, plus a row for each stop word absent from the training data."""
    stop_terms = stop_words(stop_list).distinct().withColumn("is_stop", F.lit(True))
    return replace(
        stats,
        terms=Lookup.of(stats.terms.table.join(stop_terms, "term", "full"), "term"),
    )


def zero_stop_word_weights(model: LinearModel) -> LinearModel:
    """Set the weight of marked stop words to zero, which is equivalent to removing them from the bags."""
    return replace(model, weight=F.when(F.col("is_stop"), 0.0).otherwise(model.weight))


def build_model_table(stats: TermStats) -> DataFrame:
    """Return the model as a table with columns term, spam_count, ham_count, spam_mails, ham_mails and llr."""
    term_llr = fit_log_odds(stats).weight.alias("llr")
    return stats.terms.table.select(
        "term", stats.spam_count, stats.ham_count, *stats.sizes.columns(), term_llr
    )


def compute_count_deltas(
    before: DataFrame, after: DataFrame, sizes: ClassSizes
) -> DataFrame:
    """Return per-class term counts `after` an update, with deltas: label, term, n, added, class_total, class_mails."""
    totals = after.agg(
        F.sum("spam_count").alias("spam"), F.sum("ham_count").alias("ham")
    ).first()
    per_class = (
        F.struct(
            F.lit(label).alias("label"),
            "term",
            F.col(f"{class_name}_count").alias("n"),
            (
                F.col(f"{class_name}_count")
                - F.zeroifnull(f"before.{class_name}_count")
            ).alias("added"),
            F.lit(totals[class_name]).cast("bigint").alias("class_total"),
            F.lit(class_size).cast("bigint").alias("class_mails"),
        )
        for class_name, label, class_size in (
            ("spam", SPAM, sizes.spam),
            ("ham", HAM, sizes.ham),
        )
    )
    joined = after.join(
        before.select("term", F.struct("spam_count", "ham_count").alias("before")),
        "term",
        "left",
    )
    return joined.select(F.inline(F.array(*per_class))).filter(F.col("n") > 0)


def get_top_spam_terms(
    bags: DataFrame, model: LinearModel, k: int = TOP_TERMS
) -> DataFrame:
    """Return each mail's `k` terms with the highest llr, as term_rank, term and llr."""
    top_terms = _keep_top_terms(bags, model, lambda term_llr: term_llr, k)
    ranked = top_terms.select(
        *get_mail_columns(bags), F.posexplode_outer("bag").alias("place", "entry")
    ).dropna(subset="place")
    return ranked.select(
        *get_mail_columns(bags),
        (F.col("place") + 1).alias("term_rank"),
        "entry.term",
        "entry.llr",
    )


def classify_by_strongest_terms(
    bags: DataFrame, model: LinearModel, k: int = TOP_TERMS
) -> DataFrame:
    """Score each mail by its top `k` terms by absolute llr, so that padding with benign words has little effect."""
    score = F.aggregate(
        "bag.llr",
        F.lit(model.bias),
        lambda acc, x: acc + x,
        lambda acc: snap_to_zero(acc, SCORE_TOLERANCE),
    )
    scored = _keep_top_terms(bags, model, F.abs, k).withColumns(
        {"terms_used": F.size("bag"), "score": score}
    )
    return scored.drop("bag").withColumn("prediction", label_from_score(F.col("score")))


def score_leave_one_out(bags: DataFrame) -> DataFrame:
    """Score each labelled mail with a model trained on all other mails. `bags` is read twice.

    No model is refitted: the mail's own counts are subtracted from the totals. Score and prediction
    are null if the remaining mails do not include both classes.
    """
    stats = count_terms(bags)
    is_spam, is_ham = ((F.col("label") == label).cast("int") for label in (SPAM, HAM))
    term_rows = stats.terms.select("spam_count", "ham_count").attach(
        explode_bags(bags, keep_empty=True)
    )
    counts = (
        stats.spam_count - F.col("n") * is_spam,
        stats.ham_count - F.col("n") * is_ham,
    )
    return _score_term_rows(
        term_rows,
        get_mail_columns(bags),
        *counts,
        stats.sizes.spam - is_spam,
        stats.sizes.ham - is_ham,
    )


def classify_per_mailbox(train: DataFrame, bags: DataFrame) -> DataFrame:
    """Score each mail with its mailbox's model, falling back to the shared model if the mailbox lacks a class.

    All per-mailbox models are stored in one table keyed by mailbox and term, so a large mailbox is
    partitioned by term across tasks. `train` contains labelled bags and is read three times.
    """
    shared_stats = count_terms(train)
    shared_stats.sizes.require_both()
    is_spam = F.col("label") == SPAM
    is_ham = F.col("label") == HAM
    mailbox_train = train.filter(F.col("mailbox_id").isNotNull())
    mailboxes = mailbox_train.groupBy("mailbox_id").agg(
        F.count_if(is_spam).alias("spam"), F.count_if(is_ham).alias("ham")
    )
    mailboxes = Lookup.of(
        mailboxes.filter((F.col("spam") > 0) & (F.col("ham") > 0)), "mailbox_id"
    )
    mailbox_term_counts = (
        explode_bags(mailbox_train)
        .groupBy("mailbox_id", "term")
        .agg(
            F.sum(F.when(is_spam, F.col("n"))).alias("own_spam_count"),
            F.sum(F.when(is_ham, F.col("n"))).alias("own_ham_count"),
        )
    )

    term_rows = explode_bags(mailboxes.attach(bags), keep_empty=True)
    term_rows = Lookup.of(mailbox_term_counts, "mailbox_id", "term").attach(term_rows)
    term_rows = shared_stats.terms.select("spam_count", "ham_count").attach(term_rows)

    def mailbox_or_shared(mailbox_value, shared_value) -> Column:
        return F.when(F.col("spam").isNotNull(), mailbox_value).otherwise(shared_value)

    return _score_term_rows(
        term_rows.withColumn("model", mailbox_or_shared("personal", "shared")),
        [*get_mail_columns(bags), "model"],
        mailbox_or_shared(F.col("own_spam_count"), shared_stats.spam_count),
        mailbox_or_shared(F.col("own_ham_count"), shared_stats.ham_count),
        mailbox_or_shared(F.col("spam"), shared_stats.sizes.spam),
        mailbox_or_shared(F.col("ham"), shared_stats.sizes.ham),
    )


def attribute_errors_to_terms(
    bags: DataFrame, model: LinearModel, k: int = 100
) -> DataFrame:
    """Return the `k` terms that contributed most to each error type.

    `blame` is the term's llr, signed towards the wrong class, times the number of misclassified mails containing it.
    """
    scored = classify_rowwise(
        bags.select("label", "bag", F.col("bag.term").alias("terms")), model
    )
    errors = scored.withColumn(
        "kind", error_type(F.col("label"), F.col("prediction"))
    ).dropna(subset="kind")
    error_terms = errors.select("kind", F.explode_outer("terms").alias("term")).dropna(
        subset="term"
    )
    error_terms = error_terms.groupBy("kind", "term").agg(F.count("*").alias("mails"))
    with_llr = error_terms.join(
        model.terms.select(model.weight.alias("llr")).join_side, "term", "left"
    )
    sign = F.when(F.col("kind") == "false_positive", 1).otherwise(-1)
    contribution = sign * F.col("mails") * F.coalesce("llr", F.lit(model.unseen_weight))
    contributors = with_llr.withColumn("blame", contribution).filter(
        F.col("blame") > 1e-6
    )
    # Spark limits each task's output to the top k rows per kind before shuffling for this window.
    rank_window = Window.partitionBy("kind").orderBy(F.round("blame", 6).desc(), "term")
    ranked = contributors.withColumn(
        "term_rank", F.row_number().over(rank_window)
    ).filter(F.col("term_rank") <= k)
    return ranked.select("kind", "term_rank", "term", "mails", "blame")


def _keep_top_terms(
    bags: DataFrame, model: LinearModel, rank_by: Callable[[Column], Column], k: int
) -> DataFrame:
    """Truncate each bag to the `k` entries with the highest `rank_by(llr)`, as (order, term, llr) structs."""

    def with_sort_key(entry: Column) -> Column:
        term_llr = F.coalesce(entry["llr"], F.lit(model.unseen_weight))
        # Round to nine decimals so that values differing only by floating-point noise tie; ties are broken by term.
        sort_key = F.rint(rank_by(term_llr) * -1e9).cast("bigint")
        return F.struct(
            sort_key.alias("order"), entry["term"].alias("term"), term_llr.alias("llr")
        )

    with_llr = join_bag_terms(
        bags, model.terms.select(model.weight.alias("llr")), ["term", "llr"], "left"
    )
    return with_llr.withColumn(
        "bag", F.slice(F.sort_array(F.transform("bag", with_sort_key)), 1, k)
    )


def _score_term_rows(
    term_rows: DataFrame,
    mail_columns: list[str],
    spam_count: Column,
    ham_count: Column,
    spam_mails: Column,
    ham_mails: Column,
) -> DataFrame:
    """Aggregate term rows into one score per mail, using counts and class sizes that vary by mail."""
    term_llr = F.when(
        F.col("term").isNotNull(), llr(spam_count, ham_count, spam_mails, ham_mails)
    ).otherwise(0.0)
    prior = F.log(F.try_divide(F.max(spam_mails), F.max(ham_mails)))
    return _with_prediction(
        term_rows.groupBy(*mail_columns).agg((prior + F.sum(term_llr)).alias("score"))
    )


def _with_prediction(scored: DataFrame) -> DataFrame:
    snapped = scored.withColumn("score", snap_to_zero(F.col("score"), SCORE_TOLERANCE))
    return snapped.withColumn("prediction", label_from_score(F.col("score")))
