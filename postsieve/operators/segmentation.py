"""Segment raw text into words and bags of words.

These transforms replace the `text` column and pass all other columns through, so select only the
columns you need first.
"""

import math
from collections.abc import Callable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postsieve.functions.text import (
    FIRST_HAN,
    LAST_HAN,
    clean_text,
    is_han,
    extract_words,
    strip_whitespace,
)
from postsieve.kernels.bags import count_ids
from postsieve.kernels.batches import split_into_lists, pieces
from postsieve.kernels.lattice import (
    UTF8_BYTES_PER_CHAR,
    segment_with_matches,
    segment_with_trie,
    index_lexicon,
)
from postsieve.operators.bags import bag_of_words, bag_type, join_bag_terms
from postsieve.operators.joins import Lookup, get_broadcast_limit
from postsieve.operators.spreading import shrink_and_repartition_texts
from postsieve.sources.scratch import spill

WORDS_TYPE = "array<string>"
_BYTES_PER_ENTRY = 64


def clean_lexicon(lexicon: DataFrame) -> DataFrame:
    """Keep entries with a non-empty `word` and a positive `freq`, summing the frequencies of duplicate words."""
    return (
        _filter_valid_entries(lexicon).groupBy("word").agg(F.sum("freq").alias("freq"))
    )


def stop_words(stop_list: DataFrame) -> DataFrame:
    """Return the trimmed, non-blank stop list entries as `term`."""
    return stop_list.select(strip_whitespace(F.col("entry")).alias("term")).filter(
        F.col("term") != ""
    )


def remove_stop_words(bags: DataFrame, stop_list: DataFrame) -> DataFrame:
    """Remove the stop words from every bag."""
    stop_lookup = Lookup.of(
        stop_words(stop_list).distinct().withColumn("is_stop", F.lit(True)), "term"
    )
    filtered_bag = F.filter("bag", lambda entry: entry["is_stop"].isNull())
    flagged = join_bag_terms(bags, stop_lookup, ["term", "n", "is_stop"], "left")
    return flagged.withColumn(
        "bag", F.transform(filtered_bag, lambda entry: entry.dropFields("is_stop"))
    )


def build_whitespace_bags(documents: DataFrame) -> DataFrame:
    """Replace `text` with a `bag` of its lower-cased words, for whitespace-delimited languages."""
    return shrink_and_repartition_texts(documents).select(
        *_passthrough_columns(documents),
        bag_of_words(extract_words(F.lower("text"))).alias("bag")
    )


def build_han_segmenter(
    lexicon: DataFrame, stop_list: DataFrame | None = None
) -> "Segmenter":
    """Build a segmenter that splits the Han characters of a text into the most probable word sequence.

    Uses a unigram model with word probability freq / total. Where no lexicon word starts, the single
    character counts as a word of frequency 1. Stop words are removed from bags after segmentation,
    so their neighbours are never merged. Falls back to a join if the lexicon is too large to broadcast.
    """
    spark = lexicon.sparkSession
    entries = _filter_valid_entries(lexicon).select(
        "word", F.col("freq").cast("double")
    )
    if stop_list is not None:
        entries = entries.unionByName(
            stop_words(stop_list).toDF("word"), allowMissingColumns=True
        )
    max_entries = get_broadcast_limit(spark) // _BYTES_PER_ENTRY
    collected = (
        entries.withColumn("word", F.when(is_han(F.col("word")), F.col("word")))
        .limit(max_entries + 1)
        .toArrow()
    )
    if collected.num_rows <= max_entries and collected.nbytes <= get_broadcast_limit(
        spark
    ):
        return BroadcastSegmenter(spark, collected)
    return JoinSegmenter(lexicon, stop_list)


class BroadcastSegmenter:
    """Segments texts map-side using a broadcast lexicon, so no shuffle is required."""

    def __init__(self, spark: SparkSession, entries: pa.Table):
        """Index and broadcast `entries` (word, freq). Stop words have a null freq; unmatchable words a null word."""
        total_freq = pc.sum(entries["freq"]).as_py() or 1.0
        word_freqs = entries.drop_null().group_by("word").aggregate([("freq", "sum")])
        alphabet = pa.array(
            [chr(code) for code in range(ord(FIRST_HAN), ord(LAST_HAN) + 1)]
        )
        terms, model = index_lexicon(
            word_freqs["word"].combine_chunks(),
            word_freqs["freq_sum"].to_numpy(),
            total_freq,
            alphabet,
        )
        is_stop = pc.is_in(terms, entries["word"].filter(entries["freq"].is_null()))
        self._shared = spark.sparkContext.broadcast(
            (terms, model, ~is_stop.to_numpy(zero_copy_only=False))
        )

    def words(self, mails: DataFrame) -> DataFrame:
        """Replace `text` with `words`, in order and including stop words."""
        return self._cut(
            mails,
            "words",
            WORDS_TYPE,
            lambda ids, sizes, terms, keep_mask: split_into_lists(
                terms.take(ids), sizes
            ),
        )

    def bags(self, mails: DataFrame) -> DataFrame:
        """Replace `text` with `bag`, excluding stop words."""
        return self._cut(mails, "bag", bag_type(), count_ids)

    def _cut(
        self,
        mails: DataFrame,
        output_col: str,
        result_type: str,
        build_result: Callable[..., pa.Array],
    ) -> DataFrame:
        broadcast_lexicon = self._shared

        @F.arrow_udf(result_type)
        def segment(texts: pa.Array) -> pa.Array:
            terms, model, keep_mask = broadcast_lexicon.value
            segmented = (
                segment_with_trie(texts[chunk], *model) for chunk in pieces(texts)
            )
            return pa.concat_arrays(
                [build_result(ids, sizes, terms, keep_mask) for ids, sizes in segmented]
            )

        return shrink_and_repartition_texts(mails, clean_text).select(
            *_passthrough_columns(mails), segment("text").alias(output_col)
        )


class JoinSegmenter:
    """Segments texts by joining their substrings to the lexicon, which can be of any size."""

    def __init__(self, lexicon: DataFrame, stop_list: DataFrame | None):
        aggregates = {
            "total": F.sum(F.col("freq").cast("double")),
            "lengths": F.collect_set(F.length("word")),
        }
        self._lexicon = Lookup.of(clean_lexicon(lexicon), "word", **aggregates)
        self._stop_list = stop_list

    def bags(self, mails: DataFrame) -> DataFrame:
        """Replace `text` with `bag`, excluding stop words."""
        bags = (
            self.words(mails)
            .withColumn("bag", bag_of_words(F.col("words")))
            .drop("words")
        )
        return (
            bags
            if self._stop_list is None
            else remove_stop_words(bags, self._stop_list)
        )

    def words(self, mails: DataFrame) -> DataFrame:
        """Replace `text` with `words`, in order and including stop words."""
        total_freq = self._lexicon.totals["total"] or 1.0
        texts = spill(
            shrink_and_repartition_texts(mails, clean_text).withColumn(
                "_row", F.monotonically_increasing_id()
            )
        )

        # Slicing binary data takes constant time, whereas slicing a string scans it from the start.
        start, length = F.col("start"), F.col("length")
        substrings = (
            texts.select(
                "_row",
                F.col("text").cast("binary").alias("utf8"),
                F.length("text").alias("size"),
            )
            .withColumn("start", F.explode(F.sequence(F.lit(0), "size")))
            .withColumn(
                "length",
                F.explode(F.lit(self._lexicon.totals["lengths"]).cast("array<int>")),
            )
            .filter(start + length <= F.col("size"))
            .withColumn(
                "word",
                F.substring(
                    "utf8",
                    start * UTF8_BYTES_PER_CHAR + 1,
                    length * UTF8_BYTES_PER_CHAR,
                ).cast("string"),
            )
            .select("_row", "start", "length", "word")
        )
        match = F.struct(
            "start", "length", F.log(F.col("freq") / total_freq).alias("weight")
        )
        matches = self._lexicon.attach(substrings, "inner").groupBy("_row")
        matches = matches.agg(F.sort_array(F.collect_list(match)).alias("matches"))

        @F.arrow_udf(WORDS_TYPE)
        def segment(cleaned: pa.Array, match_lists: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    segment_with_matches(
                        cleaned[chunk], match_lists[chunk], -math.log(total_freq)
                    )
                    for chunk in pieces(cleaned)
                ]
            )

        words = segment("text", "matches").alias("words")
        return texts.join(matches, "_row", "left").select(
            *_passthrough_columns(mails), words
        )


Segmenter = BroadcastSegmenter | JoinSegmenter


def _filter_valid_entries(lexicon: DataFrame) -> DataFrame:
    return lexicon.filter((F.col("word") != "") & (F.col("freq") > 0))


def _passthrough_columns(mails: DataFrame) -> list[str]:
    return [name for name in mails.columns if name != "text"]
