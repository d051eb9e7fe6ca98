"""Deterministic hash-based sampling. Results depend on the row id and the seed, never on partitioning."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42


def draw(row_id: Column, seed: int, purpose: str) -> Column:
    """Hash `row_id` to a uniform 64-bit integer. Values for different seeds or purposes are independent."""
    return F.xxhash64(F.lit(f"{purpose}:{seed}"), F.xxhash64(row_id))


def is_sampled(
    row_id: Column, fraction: float, seed: int = DEFAULT_SEED, purpose: str = "sample"
) -> Column:
    """Return true with probability `fraction`. For a given seed, smaller samples are subsets of larger ones."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"fraction must lie between 0 and 1, not {fraction}")
    return F.shiftrightunsigned(draw(row_id, seed, purpose), 11) < fraction * 2.0**53
