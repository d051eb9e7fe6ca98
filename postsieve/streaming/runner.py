"""Helpers for writing a stream to a store with one commit per micro-batch.

Writes are idempotent: each job records its processed IDs in the same commit as its results, so batches
that Spark retries after a restart and rows that the queue redelivers are both deduplicated. Jobs that
track IDs in Spark's state store instead skip batches that are already committed.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postsieve.operators.reports import filter_valid_reports
from postsieve.session import session_settings
from postsieve.sources.scratch import scratch_scope, spill
from postsieve.sources.store import Store

_STATE_STORE_CONFIG = {
    "providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "rocksdb.changelogCheckpointing.enabled": "true",
    "rocksdb.boundedMemoryUsage": "true",
    # Otherwise each state store preallocates about 70 MB of disk per partition, regardless of its size.
    "rocksdb.allowFAllocate": "false",
}


def start(
    stream_df: DataFrame,
    output_path: str,
    process_batch: Callable[[Store, DataFrame], None],
    every: str | None,
) -> StreamingQuery:
    """Start a query that stages each batch's changes with `process_batch` and commits them with `batch_id` as metadata.

    `every` is a trigger interval such as '1 minute'. If it is None, the query processes all available data and stops.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        store = Store(batch_df.sparkSession, output_path)
        store.facts["batch_id"] = batch_id
        with scratch_scope():
            process_batch(store, batch_df)
        store.commit()

    return _start(stream_df, output_path, commit_batch, every)


def start_stateful_stream(
    stream_df: DataFrame,
    output_path: str,
    process_batch: Callable[[Store, DataFrame], None],
    every: str | None,
) -> StreamingQuery:
    """Like `start`, but for a stateful stream. State is kept on disk in RocksDB with changelog checkpointing."""

    @scratch_scope()
    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Evaluating a batch advances the state, so materialize it exactly once, even if it is already committed.
        store = Store(batch_df.sparkSession, output_path)
        materialized_df = spill(batch_df)
        if batch_id > store.facts.get("batch_id", -1):
            process_batch(store, materialized_df)
            store.commit(batch_id=batch_id)

    settings = {
        f"spark.sql.streaming.stateStore.{key}": value
        for key, value in _STATE_STORE_CONFIG.items()
    }
    with session_settings(stream_df.sparkSession, settings):
        return _start(stream_df, output_path, commit_batch, every)


def start_feed_and_reports_stream(
    feed_df: DataFrame,
    reports_df: DataFrame,
    output_path: str,
    preprocess: Callable[[DataFrame], DataFrame],
    process_batch: Callable[[Store, DataFrame, DataFrame], None],
    every: str | None,
) -> StreamingQuery:
    """Like `start`, but union the feed with the valid reports so that both advance in the same commit.

    `preprocess` reduces each row's `text` to what the job needs, so that the batch is read only once.
    `process_batch` then receives the batch's messages and reports as separate DataFrames.
    """

    def split_and_process(store: Store, batch_df: DataFrame) -> None:
        preprocessed_df = spill(preprocess(batch_df))
        is_report = F.col("report_id").isNotNull()
        messages_df = preprocessed_df.filter(~is_report).drop(
            "report_id", "reported_at", "label"
        )
        process_batch(
            store,
            messages_df,
            preprocessed_df.filter(is_report).select(reports_df.columns),
        )

    messages_df = feed_df.select("message_id", "received_at", "text")
    return start(
        messages_df.unionByName(
            filter_valid_reports(reports_df), allowMissingColumns=True
        ),
        output_path,
        split_and_process,
        every,
    )


def get_checkpoint_location(output_path: str) -> str:
    """Return the checkpoint directory of the stream that writes to `output_path`."""
    return f"{output_path}/_checkpoint"


def _start(
    stream_df: DataFrame, output_path: str, commit_batch: Callable, every: str | None
) -> StreamingQuery:
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream_df.writeStream.foreachBatch(commit_batch).option(
        "checkpointLocation", get_checkpoint_location(output_path)
    )
    return writer.trigger(**trigger).start()
