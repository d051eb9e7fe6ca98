"""Deterministic sampling and splitting. Each mail's assignment depends only on its id and the seed."""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postsieve.functions.chance import DEFAULT_SEED, draw, is_sampled

# Default fractions of mail for a sample and for the train split.
SAMPLE_FRACTION = 0.01
TRAIN_FRACTION = 0.8

_HISTOGRAM_BITS = 8
_MAX_CANDIDATES = 10_000


def mark_sample(
    mails: DataFrame, fraction: float = SAMPLE_FRACTION, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add a `kept` flag that is true for each mail independently with probability `fraction`."""
    return mails.withColumn("kept", is_sampled(F.col("mail_id"), fraction, seed))


def train_dev_split(
    mails: DataFrame, share: float = TRAIN_FRACTION, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add `split`: 'train' for exactly floor(share * n) randomly chosen mails and 'dev' for the rest.

    The mails with the lowest seeded hashes go to train. The cutoff is computed from histograms of
    the hashed ids alone, so the full rows are neither sorted nor shuffled.
    """
    if not 0 <= share <= 1:
        raise ValueError(f"share must lie between 0 and 1, not {share}")
    split_hash = draw(F.col("mail_id"), seed, "split")
    return mails.withColumn(
        "split",
        F.when(
            _is_in_lowest_fraction(mails, split_hash, Fraction(str(share))), "train"
        ).otherwise("dev"),
    )


def _is_in_lowest_fraction(mails: DataFrame, luck: Column, share: Fraction) -> Column:
    """Return a predicate for the lowest `share` of mails by the hash `luck`, finding the cutoff by radix selection."""
    candidates = mails.select(luck.alias("luck"), "mail_id")
    target_rank = None
    for shift in range(64 - _HISTOGRAM_BITS, -1, -_HISTOGRAM_BITS):
        histogram = sorted(
            candidates.groupBy(F.shiftright("luck", shift)).count().collect()
        )
        if target_rank is None:
            target_rank = math.floor(
                share * sum(bucket_size for _, bucket_size in histogram)
            )
            if target_rank == 0:
                return F.lit(False)
        for prefix, bucket_size in histogram:
            if target_rank <= bucket_size:
                break
            target_rank -= bucket_size
        candidates = candidates.filter(F.shiftright("luck", shift) == prefix)
        if bucket_size <= _MAX_CANDIDATES:
            break
    cutoff = candidates.orderBy("luck", "mail_id").take(target_rank)[-1]
    return (luck < cutoff.luck) | (
        (luck == cutoff.luck) & (F.col("mail_id") <= cutoff.mail_id)
    )
