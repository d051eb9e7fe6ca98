"""Queries over the live mail feed and user reports. Each stream runs until caught up, then its table is returned."""

from pyspark.sql import DataFrame, SparkSession

from postsieve.jobs.backtest import backtest_daily_retraining
from postsieve.jobs.release import release_cascade
from postsieve.jobs.report_labels import apply_reports, read_labeled_messages
from postsieve.jobs.training import train_live_filter, train_text_filter
from postsieve.plans.rules import known_relays
from postsieve.plans.shared import build_term_segmenter
from postsieve.sources.scratch import create_scratch_folder
from postsieve.sources.store import Store
from postsieve.sources.tables import Corpus
from postsieve.streaming import accuracy, bursts, feedback, live_filter, serving


def merge_report_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Merge user reports into a labelled training table, keeping the latest label for each message."""
    corpus = Corpus(spark, folder)
    store = Store(spark, create_scratch_folder(spark, "report-labels"))
    apply_reports(store, corpus.table("user_reports"), corpus.table("mail_feed"))
    return read_labeled_messages(store)


def daily_retrain_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each live message with the filter retrained the previous midnight and with a static baseline."""
    return backtest_daily_retraining(
        Corpus(spark, folder), create_scratch_folder(spark, "backtest")
    )


def stream_score_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the log-odds score and both rule results for every live message, exactly once."""
    corpus = Corpus(spark, folder)
    model_path = create_scratch_folder(spark, "model")
    output_path = create_scratch_folder(spark, "verdicts")
    train_live_filter(corpus, model_path)
    live_filter.start_scoring(
        corpus.stream("mail_feed"), model_path, output_path
    ).awaitTermination()
    predictions = Store(spark, output_path).read("messages")
    return predictions.select(
        "message_id", "mailbox_id", "score", "prediction", "flag", "trust"
    )


def stream_released_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Release the rules and classifier as one saved model, and classify each live message with the active release."""
    corpus = Corpus(spark, folder)
    release_path = create_scratch_folder(spark, "release")
    output_path = create_scratch_folder(spark, "served")
    release_cascade(corpus, release_path)
    serving.start_serving(
        corpus.stream("mail_feed"), release_path, output_path
    ).awaitTermination()
    return (
        Store(spark, output_path)
        .read("messages")
        .select("message_id", "release", "score", "decided_by", "prediction")
    )


def stream_hourly_rule_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Count live messages and rule hits per hour of send time, updating past hours when late data arrives."""
    feed = Corpus(spark, folder).stream("mail_feed")
    output_path = create_scratch_folder(spark, "hourly")
    live_filter.start_hourly_counts(
        feed, known_relays(spark, folder), output_path
    ).awaitTermination()
    return Store(spark, output_path).read("hourly")


def stream_relay_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each relay's live traffic into bursts with gaps of at most 30 minutes."""
    output_path = create_scratch_folder(spark, "bursts")
    bursts.start_burst_detection(
        Corpus(spark, folder).stream("mail_feed"), output_path
    ).awaitTermination()
    return Store(spark, output_path).read("bursts")


def stream_ip_reputation(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update relay reputation from user reports on live mail."""
    output_path = create_scratch_folder(spark, "live-reputation")
    feedback.start_reputation_updates(
        *Corpus(spark, folder).feed_and_reports(), output_path
    ).awaitTermination()
    return feedback.read_current_reputation(Store(spark, output_path))


def stream_term_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Train the log-odds model online from user reports, retracting earlier counts when a label is reversed."""
    corpus = Corpus(spark, folder)
    output_path = create_scratch_folder(spark, "online-model")
    feedback.start_online_training(
        *corpus.feed_and_reports(), build_term_segmenter(corpus), output_path
    ).awaitTermination()
    return feedback.read_current_term_counts(Store(spark, output_path))


def stream_report_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Track the live filter's daily accuracy against the reports filed within a day of delivery."""
    corpus = Corpus(spark, folder)
    output_path = create_scratch_folder(spark, "live-accuracy")
    accuracy.start_daily_accuracy(
        *corpus.feed_and_reports(), train_text_filter(corpus), output_path
    ).awaitTermination()
    return accuracy.read_daily_accuracy(Store(spark, output_path))
