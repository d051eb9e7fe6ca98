"""Jobs that split a labeled collection into train and dev files, or sample from it."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postsieve.functions.chance import DEFAULT_SEED, draw
from postsieve.functions.labels import parse_label
from postsieve.operators.sampling import (
    SAMPLE_FRACTION,
    TRAIN_FRACTION,
    mark_sample,
    train_dev_split,
)
from postsieve.sources.csv_files import collapse_broken_records, read_mail, write_splits
from postsieve.sources.scratch import spill
from postsieve.sources.store import Store
from postsieve.sources.tables import SCHEMAS

log = logging.getLogger(__name__)


def split_collection(
    spark: SparkSession,
    table: str,
    output: str,
    share: float = TRAIN_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Publish the train and dev sets as CSV folders under `splits`, and mails without a valid label as `quarantine`.

    Returns mail_id, split, label and text of the mails that were split.
    """
    mails = spark.read.schema(SCHEMAS["raw_mail"]).parquet(table)
    label = parse_label(F.col("label"))
    valid_mails = mails.filter(label.isNotNull()).withColumns(
        {"label": label, "text": F.coalesce("text", F.lit(""))}
    )
    split_df = train_dev_split(valid_mails, share, seed)

    store = Store(spark, output)
    store.put("quarantine", mails.filter(label.isNull()))
    write_splits(split_df, store.reserve("splits"))
    store.commit(share=share, seed=seed)
    return split_df.select("mail_id", "split", "label", "text")


def split_csv(
    spark: SparkSession,
    source: str,
    output: str,
    has_header: bool | Column = False,
    share: float = TRAIN_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Split a labeled CSV file or folder of CSV files into randomly ordered train and dev files under `splits`.

    Rejected records are published in full as `quarantine`, and their count is saved as `rejected` in the store's `facts`.
    Returns all records from `read_mail` with an added `split` column: 'train', 'dev' or 'rejected'.
    """
    records = spill(read_mail(spark, source, has_header, has_labels=True))
    is_ok = F.col("status") == "ok"
    split_df = train_dev_split(records.filter(is_ok), share, seed)

    store = Store(spark, output)
    rejected_df = collapse_broken_records(
        store.put("quarantine", records.filter(~is_ok))
    )
    write_splits(
        split_df.orderBy("split", draw(F.col("mail_id"), seed, "order")),
        store.reserve("splits"),
    )
    store.commit(share=share, seed=seed, rejected=rejected_df.count())
    log.info("rejected %s records", store.facts["rejected"])
    return split_df.unionByName(rejected_df.withColumn("split", F.lit("rejected")))


def sample_collection(
    mails: DataFrame,
    output: str,
    fraction: float = SAMPLE_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Publish the sampled mails, unchanged, as `sample`. Returns mail_id and the `kept` flag for all mails."""
    flagged_df = mark_sample(mails, fraction, seed)
    store = Store(mails.sparkSession, output)
    store.put("sample", flagged_df.filter("kept").drop("kept"))
    store.commit(fraction=fraction, seed=seed)
    return flagged_df.select("mail_id", "kept")
