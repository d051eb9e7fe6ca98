"""Ingest CSV exports from the landing folder into mail tables.

Exports are immutable files at `<landing>/<labeled|unlabeled>/<header|no_header>/<file_id>.csv`. Files with other
extensions, such as in-progress uploads, are ignored. The output store contains five tables that are committed
atomically:

- `labeled_mail` and `unlabeled_mail`: valid records, with mail ids assigned in file and record order
- `quarantine`: rejected records in their original form, with their status
- `files`: the ingested files, tracked so that no file is loaded twice
- `misplaced`: CSV files that were not loaded, with the status 'bad_name', 'repeated_id' or 'record_too_large'

Ingestion is incremental: only new files are opened, by explicit path. `files` is partitioned by id range, and only the
relevant partitions are read. If the landing folder is too large to list, a *manifest* can be used instead: a text file
with one relative path per line, such as `labeled/header/7.csv`, produced by the uploader or from storage notifications.
"""

import logging
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from postsieve.functions.labels import HAM, SPAM
from postsieve.functions.text import strip_whitespace
from postsieve.operators.joins import Lookup
from postsieve.operators.ordering import add_row_numbers
from postsieve.session import run_concurrently
from postsieve.sources import csv_files, folders
from postsieve.sources.scratch import checkpoint_with_aggregates, scratch_scope
from postsieve.sources.store import Store

log = logging.getLogger(__name__)

EXPORT_READ_OPTIONS = {"recursiveFileLookup": True, "pathGlobFilter": "*.csv"}
# Spark needs the full file list to plan a scan, so larger loads are split into multiple scans.
FILES_PER_SCAN = 100_000
_IDS_PER_SHELF_BITS, _SHELVES = 16, 1024
_LANDING_PATH_PATTERN = r"/(labeled|unlabeled)/(header|no_header)/(-?[0-9]+)\.csv$"
_TABLE_COLUMNS = {
    "labeled_mail": ("mail_id", "file_id", "record_no", "text", "label"),
    "unlabeled_mail": ("mail_id", "file_id", "record_no", "text"),
    "quarantine": (
        "file_id",
        "has_labels",
        "record_no",
        "broken_line",
        "text",
        "status",
        "rejected_record",
    ),
}


class IngestResult(NamedTuple):
    """The number of new files, and those rejected for containing a record too large to fit in a row.

    `labeled_folders` contain only the rows that these files added to `labeled_mail`.
    """

    new_files: int
    refused: list[str]
    labeled_folders: list[str]


# Either `stage_files` or a wrapper around it that stages additional results in the same commit.
Loader = Callable[[Store, DataFrame], IngestResult]


def build_landing_path(file_id: int, has_labels: bool, has_header: bool) -> str:
    """Return an export's path relative to the landing folder."""
    return f"{'labeled' if has_labels else 'unlabeled'}/{'header' if has_header else 'no_header'}/{file_id}.csv"


def parse_landing_path(file: Column) -> dict[str, Column]:
    """Parse a landing path into file_id (null if the path is invalid), has_labels and has_header."""
    label_dir, header_dir, raw_id = (
        F.regexp_extract(file, _LANDING_PATH_PATTERN, group) for group in (1, 2, 3)
    )
    return {
        "file_id": raw_id.try_cast("bigint"),
        "has_labels": label_dir == "labeled",
        "has_header": header_dir == "header",
    }


def ingest_folder(
    spark: SparkSession, landing: str, output: str, loader: Loader | None = None
) -> Store:
    """Ingest every file in `landing` that has not yet been loaded into `output`.

    If any files contain oversized records, the rest are committed first, then `RecordTooLargeError` is raised with the
    rejected paths.
    """
    exports = spark.read.text(folders.without_patterns(landing), **EXPORT_READ_OPTIONS)
    return _commit_files(
        Store(spark, output), folders.listed_files(exports), loader or stage_files
    )


def ingest_manifest(
    spark: SparkSession,
    landing: str,
    manifest: str,
    output: str,
    loader: Loader | None = None,
) -> Store:
    """Like `ingest_folder`, but take the file list from a manifest or folder of manifests instead of listing `landing`.

    If a new file in the manifest is missing, the load fails and nothing is committed.
    """
    return _commit_files(
        Store(spark, output),
        parse_manifest(spark.read.text(manifest), landing),
        loader or stage_files,
    )


def parse_manifest(lines: DataFrame, landing: str) -> DataFrame:
    """Return the distinct URIs in a manifest as the column `file`, ignoring blank lines and surrounding whitespace.

    Lines that do not match the `build_landing_path` format are URL-encoded in full. This prevents path traversal out of
    `landing`, and they end up with the status 'bad_name'.
    """
    name = strip_whitespace(F.col("value"))
    base_uri = folders.to_escaped_uri(lines.sparkSession, landing).rstrip("/")
    safe_name = F.when(
        F.concat(F.lit("/"), name).rlike(rf"\A{_LANDING_PATH_PATTERN}"), name
    ).otherwise(F.url_encode(name))
    file = folders.to_metadata_file_path(F.concat(F.lit(f"{base_uri}/"), safe_name))
    return lines.filter(name != "").select(file.alias("file")).distinct()


@scratch_scope()
def stage_files(store: Store, landed_files: DataFrame) -> IngestResult:
    """Stage the new files in `landed_files` (URIs in the column `file`), assigning ids after all existing ones."""
    new_files, new_count = _find_new_files(store, landed_files)
    if "files" in store and not new_count:
        return IngestResult(0, [], [])
    is_ok = F.col("status") == "ok"
    offset = store.facts.get("files", 0)
    rejected_paths = []
    labeled_folders = []
    valid_files, valid_count = add_row_numbers(
        new_files.filter(is_ok), ["file_id"], "file_no", offset
    )
    for start in range(offset, offset + max(valid_count, 1), FILES_PER_SCAN):
        result = _stage_records(
            store,
            valid_files.filter(
                F.col("file_no").between(start, start + FILES_PER_SCAN - 1)
            ),
        )
        rejected_paths = rejected_paths + result.refused
        labeled_folders = labeled_folders + result.labeled_folders

    is_rejected = F.col("file").isin(rejected_paths)
    loaded_files = valid_files.filter(~is_rejected).select(
        "file_id", "file_no", "has_labels", "name"
    )
    status = (
        F.when(is_rejected, "record_too_large")
        .otherwise(F.col("status"))
        .alias("status")
    )
    run_concurrently(
        store.spark,
        lambda: store.append("files", loaded_files, _file_partition()),
        lambda: store.append(
            "misplaced", new_files.filter(~is_ok | is_rejected).select("name", status)
        ),
    )
    store.facts["files"] = offset + valid_count
    log.info(
        "loaded %s of %s new files into %s",
        valid_count - len(rejected_paths),
        new_count,
        store.path,
    )
    return IngestResult(new_count, rejected_paths, labeled_folders)


def read_labeled_records(store: Store) -> DataFrame:
    """Return file_id, record_no, text, label and status for all labeled records, including rejected ones."""
    accepted = store.read("labeled_mail").withColumn("status", F.lit("ok"))
    rejected = csv_files.collapse_broken_records(store.read("quarantine")).filter(
        "has_labels"
    )
    all_records = accepted.unionByName(rejected, allowMissingColumns=True)
    return all_records.select("file_id", "record_no", "text", "label", "status")


def build_file_report(store: Store) -> DataFrame:
    """Return spam, ham, unlabeled and rejected record counts per loaded file, plus text_chars of accepted records."""
    kind = F.col("kind")
    char_count = F.length("text").alias("chars")
    combined = store.read("files").select("file_id")
    for df in (
        store.read("labeled_mail").select("file_id", "label", char_count),
        store.read("unlabeled_mail").select(
            "file_id", F.lit("unlabeled").alias("kind"), char_count
        ),
        csv_files.collapse_broken_records(store.read("quarantine")).select(
            "file_id", F.lit("rejected").alias("kind")
        ),
    ):
        combined = combined.unionByName(df, allowMissingColumns=True)
    return combined.groupBy("file_id").agg(
        F.count_if(F.col("label") == SPAM).alias("spam"),
        F.count_if(F.col("label") == HAM).alias("ham"),
        F.count_if(kind == "unlabeled").alias("unlabeled"),
        F.count_if(kind == "rejected").alias("rejected"),
        F.zeroifnull(F.sum("chars")).alias("text_chars"),
    )


@scratch_scope()
def import_csv(
    spark: SparkSession, source: str, table: str, has_header: bool, has_labels: bool
) -> int:
    """Turn a CSV file, or a folder of them, into a new mail table such as `<folder>/train_mail.parquet`.

    Rejected records are written whole, with their status, to `<folder>/train_mail_rejected.parquet`, and the number of
    its rows is returned. A mail whose only fault is its label also stays in the table without one, so that jobs score
    it but never learn from it.
    """
    mails = csv_files.read_mail(spark, source, has_header, has_labels)
    status = F.col("status")
    observation = Observation()
    label_cols = [F.col("label").cast("string")] if has_labels else []
    well_formed = mails.filter(status.isin("ok", "bad_label"))
    well_formed.select(
        "mail_id", F.lit(None).cast("bigint").alias("mailbox_id"), "text", *label_cols
    ).write.parquet(table)
    quarantine_path = f"{table.rstrip('/').removesuffix('.parquet')}_rejected.parquet"
    mails.filter(status != "ok").drop("text", "label").observe(
        observation, F.count("*").alias("n")
    ).write.parquet(quarantine_path)
    log.info("wrote %s rejected rows to %s", observation.get["n"], quarantine_path)
    return observation.get["n"]


def _commit_files(store: Store, landed_files: DataFrame, loader: Loader) -> Store:
    facts_before = dict(store.facts)
    result = loader(store, landed_files)
    if result.new_files or store.facts != facts_before:
        store.commit()
    if result.refused:
        raise csv_files.RecordTooLargeError(result.refused)
    return store


def _file_partition() -> Column:
    """Return the `files` partition key for a file_id. Files that arrive together usually share a partition."""
    return F.pmod(F.shiftright("file_id", _IDS_PER_SHELF_BITS), F.lit(_SHELVES)).cast(
        "string"
    )


def _find_new_files(store: Store, landed_files: DataFrame) -> tuple[DataFrame, int]:
    """Return the files not yet recorded in the store, with their validation status, and their count."""
    file_id, file = F.col("file_id"), F.col("file")
    name = F.coalesce(F.regexp_substr(file, F.lit(_LANDING_PATH_PATTERN)), file)
    files = landed_files.withColumns(parse_landing_path(file) | {"name": name})

    # Resolve duplicate ids in favor of the file already loaded, or else the name that sorts first.
    candidates = files.select(file_id, F.lit(True).alias("is_new"), "name")
    if "files" in store:
        loaded_files = store.read(
            "files", files.agg(F.collect_set(_file_partition())).first()[0]
        )
        candidates = candidates.union(
            loaded_files.select(file_id, F.lit(False), "name")
        )
        files = files.join(
            loaded_files.select("name").union(store.read("misplaced").select("name")),
            "name",
            "anti",
        )
    id_owners = candidates.groupBy(file_id).agg(
        F.min(F.struct("is_new", "name"))["name"].alias("owner")
    )
    status = (
        F.when(file_id.isNull(), "bad_name")
        .when(F.col("name") != F.col("owner"), "repeated_id")
        .otherwise("ok")
    )
    new_files = files.join(id_owners, "file_id", "left").withColumn("status", status)
    new_files, aggregates = checkpoint_with_aggregates(new_files, files=F.count("*"))
    return new_files, aggregates["files"]


def _stage_records(store: Store, valid_files: DataFrame) -> IngestResult:
    """Scan at most `FILES_PER_SCAN` files and stage their records."""
    file_lookup = Lookup.of(
        valid_files.select("file", "file_id", "file_no", "has_labels", "has_header"),
        "file",
    )
    paths = file_lookup.table.select("file").toArrow()["file"].to_pylist()
    rejected_paths = []
    try:
        raw_records = csv_files.read_records(csv_files.read_lines(store.spark, paths))
    except csv_files.RecordTooLargeError as error:
        log.error("%s", error)
        rejected_paths = error.files
        raw_records = csv_files.read_records(
            csv_files.read_lines(store.spark, sorted(set(paths) - set(rejected_paths)))
        )
    records = csv_files.parse_records(
        file_lookup.attach(raw_records, "inner").drop("file"),
        F.col("has_header"),
        F.col("has_labels"),
    )
    target_table = F.when(F.col("status") != "ok", "quarantine").when(
        F.col("has_labels"), "labeled_mail"
    )
    mail_id = csv_files.mail_id(F.col("file_no"), F.col("record_no"))
    routed = records.withColumns(
        {"mail_id": mail_id, "table": target_table.otherwise("unlabeled_mail")}
    )
    return IngestResult(
        len(paths),
        rejected_paths,
        store.append_to_each("records", routed, _TABLE_COLUMNS)["labeled_mail"],
    )
