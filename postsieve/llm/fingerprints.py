"""SpotSigs document fingerprints (Theobald, Siddharth and Paepcke, 2008).

Stopwords are frequent in prose but rare in boilerplate such as menus and banners. A *spot signature* is a stopword with
a short chain of the content words after it, and a text's fingerprint is the set of its signatures. Fingerprints need no
corpus statistics, so they are comparable across corpora and runs.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from postsieve.llm.kernels import spots
from postsieve.llm.set_join import set_similarity_join

# Stopwords (articles, auxiliaries, conjunctions, prepositions), one line each: English, German, French, Spanish, Chinese.
COMMON_WORDS = tuple("""
    a an and are as at be by can for from had has have in is it not of on or that the this to was were will with
    als auf das dem den der des die ein eine für hat im ist mit nicht sich sind und von war wird zu
    au avec dans de du en est et la le les par pas pour que qui sont sur un une
    al con del el es las lo los no para por se son su una y
    不 了 和 在 是 有 的
    """.split())


@dataclass(frozen=True)
class SpotSigs:
    """Spot signature generator. Text is lower-cased and tokenized into runs of letters, digits and non-ASCII symbols.

    Each Han or kana character is a separate word. A chain has `chain` content words, spaced `distance` content words
    apart, and is truncated at the end of the text. If stopwords make up at most `prose_share` of a text, every word is
    used as an anchor, so that lists and other languages also get fingerprints. The fingerprint is empty only if the
    text is null or has no words. Even very long texts are processed in full, using about 30 times their size in memory.
    """

    common_words: Sequence[str] = COMMON_WORDS
    chain: int = 3
    distance: int = 1
    prose_share: float = 0.03

    def __post_init__(self):
        if min(self.chain, self.distance) < 1 or not 0 <= self.prose_share <= 1:
            raise ValueError(
                "chain and distance must be at least 1, and prose_share between 0 and 1"
            )

    def fingerprint(
        self,
        docs: DataFrame,
        version_columns: Sequence[str] = (),
        keep_columns: Sequence[str] = ("doc_id",),
        threshold: float = 0.0,
    ) -> DataFrame:
        """Return `keep_columns` and `fingerprint` (the text's ordered signatures, base64-encoded) for every row.

        `version_columns` lists extra text columns, such as a page's earlier crawl. Each adds `<name>_fingerprint` and
        `near_<name>`, its Jaccard similarity to the text: 0 if below `threshold`, and 1 for two empty fingerprints.
        Rows are processed independently, so null and duplicate ids pass through. Other columns are ignored.
        Empty input produces empty output.
        """
        texts = (
            F.col(name).cast("string").alias(f"text{i}")
            for i, name in enumerate(["text", *version_columns])
        )
        rows = docs.select(F.struct(*keep_columns).alias("row"), *texts)
        new_columns = {"fingerprint": StringType()} | {
            f"{name}_fingerprint": StringType() for name in version_columns
        }
        new_columns |= {f"near_{name}": DoubleType() for name in version_columns}
        data_types = [rows.schema["row"].dataType, *new_columns.values()]
        compare = partial(
            spots.compare_versions,
            signatures_of=self._signatures_of,
            threshold=threshold,
        )
        result = rows.mapInArrow(
            compare,
            StructType(
                [
                    StructField(f"c{i}", data_type)
                    for i, data_type in enumerate(data_types)
                ]
            ),
        )
        return result.toDF("row", *new_columns).select("row.*", *new_columns)

    def near_duplicates(
        self, docs: DataFrame, threshold: float = 0.75, count_links: bool = True
    ) -> DataFrame:
        """Link all documents whose fingerprints have a Jaccard similarity of at least `threshold`.

        Sets are partitioned by size and compared only with sets in the same or the next lower partition (length filter)
        that share one of their rarest signatures (prefix filter). Both filters are lossless. Only fingerprints are
        shuffled.

        Returns one row per input row: doc_id, n_signatures, component_id (the smallest doc_id in its connected
        component) and, if `count_links` is set, n_links. A document with an empty fingerprint has no links. Rows with a
        null or duplicate doc_id are treated as separate documents.
        """
        texts = docs.select(
            F.col("doc_id").cast("bigint"), F.col("text").cast("string")
        )
        pack = partial(spots.pack_sets, signatures_of=self._signatures_of)
        sets = texts.mapInArrow(pack, "doc_id bigint, text binary")
        partitioner = partial(length_partition, threshold)
        components = set_similarity_join(
            sets,
            spots.unpack_sets,
            threshold,
            partition_of=partitioner,
            count_links=count_links,
        )
        link_columns = ["n_links"] if count_links else []
        return components.select(
            "doc_id", F.col("size").alias("n_signatures"), "component_id", *link_columns
        )

    @property
    def _signatures_of(self) -> Callable:
        settings = {
            "chain": self.chain,
            "distance": self.distance,
            "prose_share": self.prose_share,
        }
        return partial(
            spots.signatures,
            common=spots.hash_common_words(self.common_words),
            **settings,
        )


def length_partition(threshold: float, size: Column) -> Column:
    """Map a set size to a log-scale partition just wide enough that similar sets are at most one partition apart."""
    return F.floor(F.log(size) / (1e-3 - math.log(threshold)))
