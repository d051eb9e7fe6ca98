"""Streaming ingestion of CSV exports, discovered by listing a landing directory or reading manifests."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postsieve.jobs.ingest import (
    EXPORT_READ_OPTIONS,
    FILES_PER_SCAN,
    Loader,
    parse_manifest,
    stage_files,
)
from postsieve.session import limit_listing_parallelism
from postsieve.sources import folders
from postsieve.sources.csv_files import FILE_SCHEMA
from postsieve.sources.store import Store
from postsieve.streaming import runner


def start_file_ingest(
    spark: SparkSession,
    landing_path: str,
    output_path: str,
    every: str | None = None,
    files_per_batch: int = FILES_PER_SCAN,
    loader: Loader = stage_files,
) -> StreamingQuery:
    """Append each new export exactly once to the tables described in `postsieve.jobs.ingest`.

    The stream is used only for file discovery. Each batch reads just the new files, regardless of modification time,
    and splits large files across tasks. Rejected files are logged as errors and do not stop the stream.
    """

    def process_batch(store: Store, _: DataFrame) -> None:
        loader(
            store,
            _read_batch_file_list(
                store.spark,
                runner.get_checkpoint_location(output_path),
                store.facts["batch_id"],
            ),
        )

    reader = (
        spark.readStream.format("binaryFile")
        .schema(FILE_SCHEMA)
        .options(**EXPORT_READ_OPTIONS)
    )
    files_df = reader.load(
        folders.without_patterns(landing_path),
        maxFilesPerTrigger=files_per_batch,
        maxFileAge="36500d",
    )
    # A streaming query retains the session settings it was started with.
    with limit_listing_parallelism(spark):
        return runner.start(files_df.select("path"), output_path, process_batch, every)


def start_manifest_ingest(
    spark: SparkSession,
    landing_path: str,
    manifests_path: str,
    output_path: str,
    every: str | None = None,
    loader: Loader = stage_files,
) -> StreamingQuery:
    """Like `start_file_ingest`, but watch `manifests_path` and load the files referenced by each new manifest.

    `landing_path` is never listed, so the cost of a trigger does not grow with its file count. Duplicate references are
    allowed. Referencing a file that has not landed yet fails the stream, and the file is retried on restart.
    """

    def process_batch(store: Store, manifest_df: DataFrame) -> None:
        loader(store, parse_manifest(manifest_df, landing_path))

    return runner.start(
        spark.readStream.option("maxFileAge", "36500d").text(manifests_path),
        output_path,
        process_batch,
        every,
    )


def _read_batch_file_list(
    spark: SparkSession, checkpoint_path: str, batch_id: int
) -> DataFrame:
    """Read a batch's file list from the checkpoint's source log. Unlike the batch's rows, it includes empty files."""

    def read_log_offset(target_batch_id: int) -> int:
        return json.loads(
            folders.read_text(
                spark, f"{checkpoint_path}/offsets/{target_batch_id}"
            ).splitlines()[-1]
        )["logOffset"]

    start_offset = read_log_offset(batch_id - 1) + 1 if batch_id else 0
    log_paths = (
        f"{checkpoint_path}/sources/0/{offset}"
        for offset in range(start_offset, read_log_offset(batch_id) + 1)
    )
    resolved_paths = [
        path if folders.exists(spark, path) else f"{path}.compact" for path in log_paths
    ]
    source_log_df = spark.read.json(
        [*map(folders.without_patterns, resolved_paths)], "path string, batchId bigint"
    )
    return (
        source_log_df.filter(F.col("batchId") >= start_offset)
        .select(folders.to_metadata_file_path(F.col("path")).alias("file"))
        .distinct()
    )
