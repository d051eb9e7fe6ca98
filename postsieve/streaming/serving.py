"""Score incoming mail with the latest released model and evaluate releases against user reports."""

from functools import lru_cache

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postsieve.jobs.release import verdicts_of
from postsieve.operators.evaluation import classification_metrics
from postsieve.operators.reports import to_summaries, filter_valid_reports
from postsieve.sources.arrivals import MESSAGES
from postsieve.sources.store import Store
from postsieve.streaming import runner


def start_serving(
    feed_df: DataFrame, release_path: str, output_path: str, every: str | None = None
) -> StreamingQuery:
    """Append one prediction per message to the `messages` table, with the model version in the `release` column.

    Each batch checks for the latest release, so new releases and rollbacks take effect without a restart. The model is
    reloaded only when it changes. A replayed message keeps its first prediction, even under a different release.
    The remaining columns are message_id, mailbox_id, received_at and those returned by `verdicts_of`.
    """
    load_model = lru_cache(maxsize=1)(PipelineModel.load)

    def process_batch(store: Store, batch_df: DataFrame) -> None:
        release_store = Store(store.spark, release_path)
        predictions_df = verdicts_of(
            load_model(*release_store.locations("model")), batch_df
        ).withColumn("release", F.lit(release_store.version))
        MESSAGES.record(store, MESSAGES.unseen(store, predictions_df).table)

    return runner.start(
        feed_df.select("message_id", "mailbox_id", "received_at", "text"),
        output_path,
        process_batch,
        every,
    )


def compute_accuracy_by_release(
    predictions_df: DataFrame, reports_df: DataFrame
) -> DataFrame:
    """Return message counts, reported counts, errors and accuracy per `release` and `decided_by` step.

    Errors and accuracy cover reported messages only. Each message's latest valid report is the ground truth, so
    replayed reports do not affect the result.
    """
    labels_df = (
        to_summaries(filter_valid_reports(reports_df))
        .groupBy("message_id")
        .agg(F.max("latest")["label"].alias("label"))
    )
    metrics = classification_metrics(
        F.col("prediction"), ["false_positives", "false_negatives", "accuracy"]
    )
    agg_exprs = {"messages": F.count("*"), "reported": F.count("label"), **metrics}
    grouped = predictions_df.join(labels_df, "message_id", "left").groupBy(
        "release", "decided_by"
    )
    return grouped.agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
