"""Readers for the input tables: one Parquet file or folder per table, named `<table>.parquet`."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postsieve.functions.labels import parse_label
from postsieve.sources import folders
from postsieve.sources.store import Store

SPLITS = ("train", "dev", "test")

_LABELED_MAIL_SCHEMA = "mail_id bigint, mailbox_id bigint, text string, label string"
SCHEMAS = {
    "train_mail": _LABELED_MAIL_SCHEMA,
    "dev_mail": _LABELED_MAIL_SCHEMA,
    "raw_mail": _LABELED_MAIL_SCHEMA,
    "test_mail": "mail_id bigint, mailbox_id bigint, text string",
    "mail_feed": "message_id bigint, mailbox_id bigint, sent_at timestamp, received_at timestamp, text string",
    "user_reports": "report_id bigint, message_id bigint, reported_at timestamp, label string",
    "lexicon": "word string, freq bigint",
    "stop_list": "entry string",
    "documents": "doc_id bigint, text string",
    "labels": "doc_id bigint, quality bigint",
}


def read_labeled_mail(spark: SparkSession, path: str) -> DataFrame:
    """Read mail_id, mailbox_id, text and label (0 or 1) from a mail table, dropping rows without a valid label."""
    mails = (
        spark.read.schema(_LABELED_MAIL_SCHEMA)
        .parquet(path)
        .filter(F.col("label").isin("0", "1"))
    )
    return mails.withColumn("label", parse_label(F.col("label")))


def read_stop_list(spark: SparkSession, path: str) -> DataFrame:
    """Read a UTF-8 text file with one stop word per line as a `stop_list` table."""
    return spark.read.text(path).toDF("entry")


def read_lexicon(spark: SparkSession, path: str) -> DataFrame:
    """Read a lexicon from a job's output store, or from a UTF-8 text file whose lines begin with `word freq`."""
    if folders.is_folder(spark, path) and "lexicon" in (store := Store(spark, path)):
        return store.read("lexicon")
    return spark.read.csv(path, SCHEMAS["lexicon"], sep=" ", quote="")


@dataclass(frozen=True)
class Corpus:
    """A folder of mail tables. `stop_list_path` and `lexicon_path`, if set, override the corresponding tables."""

    spark: SparkSession
    folder: str
    stop_list_path: str | None = None
    lexicon_path: str | None = None

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def stream(self, name: str, max_files_per_trigger: int = 10_000) -> DataFrame:
        """Read a table as a stream of its existing and newly arriving files."""
        reader = self.spark.readStream.schema(SCHEMAS[name]).option(
            "maxFilesPerTrigger", max_files_per_trigger
        )
        # The braces make the path a glob, which lets the file source accept a single file too.
        return reader.option("maxFileAge", "36500d").parquet(
            f"{self.folder}/{{{name}.parquet}}"
        )

    def feed_and_reports(self) -> tuple[DataFrame, DataFrame]:
        """Return the mail feed and the user reports as streams."""
        return self.stream("mail_feed"), self.stream("user_reports")

    def mail(self, collection: str) -> DataFrame:
        """Read mail_id, mailbox_id, text and label (0, 1 or null) from 'train', 'dev', 'test' or 'raw'."""
        mails = self.table(f"{collection}_mail")
        label = (
            parse_label(F.col("label"))
            if "label" in mails.columns
            else F.lit(None).cast("int")
        )
        return mails.withColumn("label", label)

    def labeled(self, collection: str) -> DataFrame:
        """Like `mail`, but return only the rows with a valid label."""
        return read_labeled_mail(self.spark, f"{self.folder}/{collection}_mail.parquet")

    def splits(self, *names: str) -> DataFrame:
        """Return the union of the named splits (all three by default) as split, mail_id, label and text."""
        split_dfs = (
            self.mail(n).select(F.lit(n).alias("split"), "mail_id", "label", "text")
            for n in names or SPLITS
        )
        return reduce(DataFrame.unionByName, split_dfs)

    @property
    def lexicon(self) -> DataFrame:
        return (
            read_lexicon(self.spark, self.lexicon_path)
            if self.lexicon_path
            else self.table("lexicon")
        )

    @property
    def stop_list(self) -> DataFrame:
        return (
            read_stop_list(self.spark, self.stop_list_path)
            if self.stop_list_path
            else self.table("stop_list")
        )
