"""Evaluate a segmenter's word boundaries against a reference segmentation.

Few corpora are segmented by hand. Holding out some lexicon words turns any email corpus into a test set: segmentation
with the full lexicon serves as ground truth, and a segmenter without the held-out words has to recover them.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postsieve.functions.chance import DEFAULT_SEED, is_sampled
from postsieve.operators.evaluation import build_summary_table
from postsieve.operators.segmentation import Segmenter
from postsieve.operators.unseen_words import GuessingSegmenter

HELD_OUT_FRACTION = 0.1

# The true and predicted segmentations are encoded as one tag per character, showing which words end there: none (n),
# predicted only (f), true only (t) or both (b). Uppercase marks the end of a held-out word. The end of the text does
# not count as a boundary.
_COUNT_PATTERNS = {
    "true_boundaries": r"[tTbB](?!\z)",
    "found_boundaries": r"[fbB](?!\z)",
    "right_boundaries": r"[bB](?!\z)",
    "hidden_uses": r"[TB]",
    "recovered_uses": r"(?<![^bB])n*+B",
}


def is_hidden(
    word: Column, share: float = HELD_OUT_FRACTION, seed: int = DEFAULT_SEED
) -> Column:
    """Return whether `word` is held out, deterministically sampling a fraction `share` of multi-character words."""
    return (F.length(word) > 1) & is_sampled(word, share, seed, "hidden")


def drop_single_char_runs(words: Column) -> Column:
    """Remove runs of consecutive single-character words, which may be fragments of an out-of-vocabulary word."""

    def is_single_char(i: Column) -> Column:
        return F.length(F.get(words, i)).eqNullSafe(1)

    return F.filter(
        words,
        lambda _, i: ~(
            is_single_char(i) & (is_single_char(i - 1) | is_single_char(i + 1))
        ),
    )


def build_boundary_report(
    reference: DataFrame,
    segmenters: Mapping[str, Segmenter | GuessingSegmenter],
    is_held_out: Callable[[Column], Column] = lambda word: F.lit(False),
) -> DataFrame:
    """Return one row of metrics per segmentation `method`, computed in a single pass over `reference`.

    The `words` column of `reference` holds each email's true Han words. The report has the true, predicted and correct
    boundary counts across all emails, with precision, recall and F1. It also has the occurrences of held-out words,
    how many were recovered (both ends found, no split inside) and the resulting recall. Ratios with a zero denominator
    are null. Null and empty words are ignored, and emails are not deduplicated. Only partial sums are shuffled.
    """
    df = reference.select(
        F.filter(F.coalesce("words", F.array()), lambda word: word != "").alias("true")
    )
    row_specs = []
    for index, (method, segmenter) in enumerate(segmenters.items()):
        df = segmenter.words(df.withColumn("text", F.array_join("true", "")))
        # Use a generator so that Spark does not recompute the encoding for every aggregate.
        encoded = F.explode(
            F.array(_encode_boundaries(F.col("true"), F.col("words"), is_held_out))
        )
        df = df.withColumn(f"spelled_{index}", encoded).drop("words")
        row_specs.append(
            {"method": method, **_boundary_metrics(F.col(f"spelled_{index}"))}
        )
    return build_summary_table(df, row_specs)


def _encode_boundaries(
    true_words: Column, predicted_words: Column, is_held_out: Callable[[Column], Column]
) -> Column:
    def tag_chars(words: Column, end_tag: Callable[[Column], Column]) -> Column:
        return F.flatten(
            F.transform(
                words,
                lambda w: F.array_append(
                    F.array_repeat(no_end, F.length(w) - 1), end_tag(w)
                ),
            )
        )

    def merge_tags(true_tag: Column, predicted_tag: Column) -> Column:
        return F.when(predicted_tag == no_end, true_tag).otherwise(
            F.translate(true_tag, "ntT", "fbB")
        )

    no_end = F.lit("n")
    true_tags = tag_chars(
        true_words, lambda word: F.when(is_held_out(word), "T").otherwise("t")
    )
    return F.array_join(
        F.zip_with(
            true_tags, tag_chars(predicted_words, lambda word: F.lit("f")), merge_tags
        ),
        "",
    )


def _boundary_metrics(tags: Column) -> dict[str, Column]:
    counts = {
        name: F.zeroifnull(F.sum(F.regexp_count(tags, F.lit(pattern))))
        for name, pattern in _COUNT_PATTERNS.items()
    }
    return counts | {
        "boundary_precision": F.try_divide(
            counts["right_boundaries"], counts["found_boundaries"]
        ),
        "boundary_recall": F.try_divide(
            counts["right_boundaries"], counts["true_boundaries"]
        ),
        "boundary_f1": F.try_divide(
            2 * counts["right_boundaries"],
            counts["found_boundaries"] + counts["true_boundaries"],
        ),
        "hidden_recall": F.try_divide(counts["recovered_uses"], counts["hidden_uses"]),
    }
