"""Substring deduplication: keep the first occurrence of each passage and remove all later ones.

Repeats are found by recompression (Jeż, "Recompression: a simple and powerful technique for word equations", 2016).
Rounds alternate between replacing each run of a symbol and each pair of a left and a right symbol with a new symbol.
A symbol's id is a hash of its content, and a hash of the id classifies it as left or right, so all tasks assign the
same ids without a shared dictionary. Identical passages then have identical symbols, except near their boundaries.

Symbols are compared in three Spark rounds. The first shuffles the high-level symbols, about 30 words each. A symbol
with an earlier occurrence verifies all windows that start in it, so the interior of a long repeat needs no more work.
The second counts the lower-level symbols at the cores of the other windows, which prunes most of them. The third
compares the remaining windows individually; these lie at the boundaries of long repeats and around short ones.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsieve.llm.chunks import Chunks
from postsieve.llm.kernels import recompression as steps
from postsieve.llm.kernels.counting import COUNT_DTYPE, add_counts

_RESULT_SCHEMA = "doc_id bigint, n_words bigint, n_removed bigint, removed array<struct<start:bigint,end:bigint>>, text string"
# At most about one record is shuffled per three words, so one bucket can handle this many chunks.
_CHUNKS_PER_BUCKET = 4


def remove_repeated_passages(
    docs: DataFrame, window: int = 20, min_core: int = 6, rounds: int = 12
) -> DataFrame:
    """Remove every word covered by a sequence of `window` consecutive words that also occurs earlier in the corpus.

    "Earlier" means a smaller doc_id, or an earlier start in the same document. Windows are matched against the original
    input. Words are split on ASCII whitespace and compared without normalisation. `min_core` (the minimum number of
    words in a core) and `rounds` (each lengthens the high-level symbols by a third) affect only performance.

    Returns one row per input row: doc_id, n_words, n_removed, removed (word index ranges, end exclusive) and text (the
    remaining words, joined by single spaces). Other columns are ignored. A null text is treated as empty, and null
    doc_ids sort last. Rows with the same doc_id are separate documents, ordered by a hash of the text, so one copy of a
    duplicated row keeps its words. Very long texts are not split and need about 30 times their size in memory. Empty
    input returns no rows.
    """
    if window < 1 or min_core < 1:
        raise ValueError("window and min_core must be at least 1")
    chunks = Chunks.of(docs, _CHUNKS_PER_BUCKET)
    compare_args = (steps.SPAN_DTYPE, steps.repeated_stretches)
    long_repeats = chunks.round(
        partial(steps.name_long_stretches, width=window, rounds=rounds), *compare_args
    )
    core_counts = chunks.round(
        partial(steps.count_cores, width=window, min_core=min_core),
        COUNT_DTYPE,
        add_counts,
        long_repeats,
    )
    prior_results = core_counts.withColumn("is_count", F.lit(True)).union(
        long_repeats.withColumn("is_count", F.lit(False))
    )
    hash_windows = partial(
        steps.name_windows, buckets=chunks.buckets, width=window, min_core=min_core
    )
    repeats = chunks.round(hash_windows, *compare_args, prior_results).union(
        long_repeats
    )
    return chunks.finish(
        partial(steps.remove_windows, width=window), repeats, _RESULT_SCHEMA
    )
