"""Audit tables of misclassified and borderline mails with their text, partitioned by split and kind."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsieve.operators.evaluation import audit_kinds
from postsieve.operators.log_odds import TextFilter
from postsieve.session import run_concurrently
from postsieve.sources.store import Store

AUDITED_SPLITS = ("train", "dev")
_AUDIT_SCHEMA = (
    "mail_id bigint, text string, label int, prediction int, score double, kind string"
)


def classify_for_audit(text_filter: TextFilter, mails: DataFrame) -> DataFrame:
    """Classify mail, keeping `text` only for audited rows, which avoids joining it back later."""
    scored = text_filter.classify(mails.withColumn("raw_text", F.col("text")))
    return scored.withColumn(
        "text", F.when(F.size(audit_kinds()) > 0, F.col("raw_text"))
    ).drop("raw_text")


def write_audit(
    store: Store, scored: DataFrame, splits: Sequence[str] = AUDITED_SPLITS
) -> None:
    """Overwrite the audit for `splits` in the store's next commit, leaving other splits unchanged."""

    def write_split(split: str) -> None:
        audit_rows = (
            scored.filter(F.col("split") == split)
            .withColumn("kind", F.explode(audit_kinds()))
            .drop("split")
        )
        audit_rows.hint("rebalance", "kind").write.partitionBy("kind").parquet(
            store.reserve(f"audit/{split}")
        )

    run_concurrently(store.spark, *(partial(write_split, split) for split in splits))


def read_audit(store: Store, splits: Sequence[str] = AUDITED_SPLITS) -> DataFrame:
    """Read the audit for `splits`, with columns split, mail_id, kind, text, label, prediction and score."""
    reader = store.spark.read.schema(_AUDIT_SCHEMA)
    split_dfs = (
        reader.parquet(*store.locations(f"audit/{split}")).withColumn(
            "split", F.lit(split)
        )
        for split in splits
    )
    audit = reduce(DataFrame.unionByName, split_dfs)
    return audit.select(
        "split", "mail_id", "kind", "text", "label", "prediction", "score"
    )
