"""Backtest a filter that is retrained every midnight from user reports by replaying the live feed.

No per-day model is trained. Each message contributes count deltas on the dates when its label changes, and a cumulative
sum over those deltas gives the counts for every term and date at once.
"""

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postsieve.functions.labels import snap_to_zero, label_from_score
from postsieve.functions.time import utc_date
from postsieve.operators.bags import explode_bags
from postsieve.operators.evaluation import classification_metrics
from postsieve.operators.joins import Lookup
from postsieve.operators.log_odds import SCORE_TOLERANCE, fit_log_odds, llr
from postsieve.operators.reports import class_count_deltas, filter_valid_reports
from postsieve.operators.scoring import score_rowwise
from postsieve.operators.segmentation import build_han_segmenter
from postsieve.operators.term_stats import TermStats, count_terms
from postsieve.sources.scratch import checkpoint, scratch_scope, spill
from postsieve.sources.store import Store
from postsieve.sources.tables import Corpus

log = logging.getLogger(__name__)

_REPORTED_METRICS = ("mails", "accuracy", "false_positives", "false_negatives")


@scratch_scope()
def backtest_daily_retraining(corpus: Corpus, output: str) -> DataFrame:
    """Publish `predictions` and `daily` (errors per date with and without retraining), and return `predictions`.

    The log-odds model for a UTC date uses the training set plus every message received and reported before that date,
    labeled by its latest report as of then. `predictions` has the columns message_id, received_date, learned_messages,
    score, prediction, frozen_prediction (from the training set only) and label (from all reports).
    """
    segmenter = build_han_segmenter(corpus.lexicon, corpus.stop_list)
    train_stats = count_terms(
        segmenter.bags(corpus.labeled("train").select("label", "text"))
    )
    feed = corpus.table("mail_feed").select(
        "message_id", utc_date(F.col("received_at")).alias("date"), "text"
    )
    bags = score_rowwise(
        segmenter.bags(feed).withColumn("terms", F.col("bag")),
        frozen=fit_log_odds(train_stats),
    )
    bags = spill(bags.withColumnRenamed("terms", "bag").dropDuplicates(["message_id"]))

    reports = filter_valid_reports(corpus.table("user_reports")).withColumn(
        "filed", utc_date(F.col("reported_at"))
    )
    latest_report = F.max(F.struct("reported_at", "report_id", "label")).alias("latest")
    daily_reports = checkpoint(
        reports.groupBy("message_id", "filed").agg(latest_report)
    )
    scores = _score_by_date(
        bags, train_stats, checkpoint(_build_label_changes(daily_reports, bags))
    )
    labels = daily_reports.groupBy("message_id").agg(
        F.max("latest")["label"].alias("label")
    )

    store = Store(corpus.spark, output)
    predictions = store.put("predictions", scores.join(labels, "message_id", "left"))
    for row in (
        store.put("daily", _compute_daily_errors(predictions))
        .orderBy("received_date", "filter")
        .collect()
    ):
        log.info("%s", row.asDict())
    store.commit()
    return predictions


def _build_label_changes(daily_reports: DataFrame, bags: DataFrame) -> DataFrame:
    """Return (message_id, date, spam, ham) deltas by effective date: +1 on entering a class and -1 on leaving it."""
    effective_date = F.date_add(F.greatest("filed", "date"), 1).alias("date")
    history = daily_reports.join(
        bags.select("message_id", "date"), "message_id"
    ).groupBy("message_id", effective_date)
    history = history.agg(F.max("latest")["label"].alias("now"))
    history = history.withColumn(
        "before", F.lag("now").over(Window.partitionBy("message_id").orderBy("date"))
    )
    changes = history.filter(~F.col("now").eqNullSafe(F.col("before")))
    return changes.withColumns(class_count_deltas(F.col("before"), F.col("now"))).drop(
        "before", "now"
    )


def _cumulative_counts_as_of(
    deltas: DataFrame, requested: DataFrame, *key_cols: str
) -> DataFrame:
    """Return cumulative `spam` and `ham` counts as of each requested key and date. Null dates hold initial counts."""
    combined = deltas.unionByName(
        requested.withColumn("is_wanted", F.lit(True)), allowMissingColumns=True
    )
    window = Window.partitionBy(*key_cols).orderBy("date")
    running_sums = (
        F.zeroifnull(F.sum(F.sum(name)).over(window)).alias(name)
        for name in ("spam", "ham")
    )
    totals = combined.groupBy(*key_cols, "date").agg(
        *running_sums, F.bool_or("is_wanted").alias("is_wanted")
    )
    return totals.filter("is_wanted").drop("is_wanted")


def _score_by_date(
    bags: DataFrame, train_stats: TermStats, label_changes: DataFrame
) -> DataFrame:
    spam, ham = F.col("spam"), F.col("ham")
    class_sizes = _cumulative_counts_as_of(
        label_changes.drop("message_id"), bags.select("date")
    ).select(
        "date",
        (spam + train_stats.sizes.spam).alias("spam_mails"),
        (ham + train_stats.sizes.ham).alias("ham_mails"),
    )
    class_sizes = Lookup.of(class_sizes, "date")
    spam_mails = F.col("spam_mails")
    ham_mails = F.col("ham_mails")

    changed_terms = explode_bags(
        bags.select("message_id", "bag").join(label_changes, "message_id")
    )
    deltas = changed_terms.select(
        "term",
        "date",
        (spam * F.col("n")).alias("spam"),
        (ham * F.col("n")).alias("ham"),
    )
    initial_counts = train_stats.terms.table.select(
        "term", train_stats.spam_count.alias("spam"), train_stats.ham_count.alias("ham")
    )
    term_dates = explode_bags(bags).select("term", "date")
    counts = class_sizes.attach(
        _cumulative_counts_as_of(
            deltas.unionByName(initial_counts, allowMissingColumns=True),
            term_dates,
            "term",
        )
    )
    term_llrs = counts.select(
        "term", "date", llr(spam, ham, spam_mails, ham_mails).alias("llr")
    )
    term_llrs = Lookup.of(term_llrs, "term", "date")

    by_message = term_llrs.attach(explode_bags(bags, keep_empty=True)).groupBy(
        "message_id", "date", "frozen"
    )
    score = snap_to_zero(
        F.log(spam_mails / ham_mails) + F.col("evidence"), SCORE_TOLERANCE
    )
    return class_sizes.attach(
        by_message.agg(F.zeroifnull(F.sum("llr")).alias("evidence"))
    ).select(
        "message_id",
        F.col("date").alias("received_date"),
        (spam_mails + ham_mails - train_stats.sizes.total).alias("learned_messages"),
        score.alias("score"),
        label_from_score(score).alias("prediction"),
        label_from_score(F.col("frozen")).alias("frozen_prediction"),
    )


def _compute_daily_errors(predictions: DataFrame) -> DataFrame:
    renamed = predictions.withColumnsRenamed(
        {"prediction": "retrained", "frozen_prediction": "frozen"}
    )
    unpivoted = renamed.unpivot(
        ["received_date", "label"], ["retrained", "frozen"], "filter", "prediction"
    )
    metrics = classification_metrics(F.col("prediction"), _REPORTED_METRICS)
    return unpivoted.groupBy("received_date", "filter").agg(
        *(metric.alias(name) for name, metric in metrics.items())
    )
