"""Partition keys that distribute documents evenly across tasks, even when a row is heavily duplicated."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postsieve.llm.staging import write_to_staging
from postsieve.operators.joins import Lookup

CHUNK_BYTES_SETTING = "spark.postsieve.llm.chunkBytes"
_ROW_OVERHEAD_BYTES = 64


def get_chunk_bytes(spark: SparkSession) -> int:
    """Return the target number of bytes of text that a task holds at a time."""
    return int(spark.conf.get(CHUNK_BYTES_SETTING, str(3 << 20)))


def estimate_row_bytes() -> Column:
    return F.zeroifnull(F.octet_length("text")) + _ROW_OVERHEAD_BYTES


def row_hash() -> Column:
    """Hash doc_id and text, to distinguish rows with the same doc_id and spread duplicate texts across partitions."""
    return F.xxhash64(
        F.col("doc_id").cast("bigint"), F.col("text").cast("string")
    ).alias("row_hash")


@dataclass(frozen=True)
class Texts:
    """Documents with the columns doc_id, row_hash, text and copy, one row per input row.

    `copy` is a salt. When the duplicates of a row (same id and text) fill a chunk or more, each gets a distinct value,
    one of which is 0. All other rows have 0. The rows with a nonzero `copy` fit into `surplus_chunks` chunks.
    """

    rows: DataFrame
    surplus_chunks: int = 0

    @classmethod
    def of(cls, docs: DataFrame) -> "Texts":
        rows = docs.select(
            F.col("doc_id").cast("bigint"), row_hash(), F.col("text").cast("string")
        )
        rows = rows.withColumn("copy", F.lit(0))
        skewed_hashes = _find_skewed_row_hashes(rows)
        if skewed_hashes is None:
            return cls(rows)
        flagged_rows = skewed_hashes.attach(rows)
        is_skewed = F.col("chunks").isNotNull()
        # The ids are non-deterministic, so materialise them to ensure that a retried task sees the same values.
        duplicates = write_to_staging(
            flagged_rows.filter(is_skewed).withColumn(
                "copy", F.monotonically_increasing_id()
            )
        )
        min_copy_ids = Lookup.of(
            duplicates.groupBy("row_hash").agg(F.min("copy").alias("first")), "row_hash"
        )
        duplicates = min_copy_ids.attach(duplicates).withColumn(
            "copy", F.col("copy") - F.col("first")
        )
        unskewed_rows = flagged_rows.filter(~is_skewed).select(*rows.columns)
        return cls(
            unskewed_rows.unionByName(duplicates.select(*rows.columns)),
            skewed_hashes.totals["chunks"],
        )


def _find_skewed_row_hashes(rows: DataFrame) -> Lookup | None:
    """Return the row hashes whose duplicates overflow a chunk, or None. Skips reading text if all doc_ids are unique."""
    if rows.groupBy("doc_id").count().filter(F.col("count") > 1).isEmpty():
        return None
    surplus_chunks = (
        F.sum(estimate_row_bytes()) - F.max(estimate_row_bytes())
    ) / get_chunk_bytes(rows.sparkSession)
    chunk_counts = rows.groupBy("row_hash").agg(F.ceil(surplus_chunks).alias("chunks"))
    skewed_hashes = Lookup.of(
        chunk_counts.filter(F.col("chunks") > 1), "row_hash", chunks=F.sum("chunks")
    )
    return skewed_hashes if skewed_hashes.rows else None
