"""Batch top-k lexical search, ranked by BM25 in exact integer arithmetic.

One pass converts each document to a term frequency vector over the query items' vocabulary, and Spark aggregates the
corpus statistics. Each task then indexes its vectors in FP-trees, where documents share a prefix path of their most
frequent terms, and runs a branch-and-bound search for each item. Only each task's top documents per item are shuffled,
not the texts or vectors.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postsieve.llm.kernels.arrays import to_list_array
from postsieve.llm.kernels.fp_tree import (
    best_documents,
    count_vocabulary_terms,
    restricted_vectors,
    split_terms,
)
from postsieve.llm.staging import write_to_staging
from postsieve.llm.texts import estimate_row_bytes
from postsieve.operators.ordering import aggregate_preceding_rows
from postsieve.operators.spreading import shrink_and_repartition_texts
from postsieve.sources.scratch import create_scratch_folder, scratch_scope

ITEM_BLOCK_BYTES = 4 << 20
_VECTOR_SCHEMA = "doc_id bigint, n_terms bigint, terms array<int>, tfs array<int>"
_HIT_SCHEMA = "item_no bigint, doc_id bigint, score bigint"
_HIT_BYTES = 17


@dataclass(frozen=True)
class Bm25:
    """BM25 parameters: k1 in tenths (`saturation`) and b in hundredths (`length_share`).

    Let N be the number of documents with at least one term, L their total term count, and `div` floor division. A term
    with document frequency df has weight w = floor(1000 ln((2N + 2) / (2 df + 1))). A document of n terms has length
    norm m = 100 - b + (b n N div L). Each query term, including repeats, with term frequency tf in the document adds
    w (10^9 tf div (1000 tf + k1 m)) to the score.
    """

    saturation: int = 8
    length_share: int = 75

    def __post_init__(self):
        if self.saturation < 1 or not 0 <= self.length_share < 100:
            raise ValueError(
                "saturation must be at least 1, and length_share from 0 to 99"
            )


def search(
    docs: DataFrame,
    items: DataFrame,
    k: int = 10,
    scoring: Bm25 = Bm25(),
    block_bytes: int = ITEM_BLOCK_BYTES,
) -> DataFrame:
    """Return item_id, rank (1-based), doc_id and score for each item's top `k` documents with a positive score.

    `docs` needs doc_id and text; `items` (the queries) needs item_id and text. Terms are runs of ASCII letters, digits
    and non-ASCII characters, with A to Z lowercased. Items are broadcast in blocks of about `block_bytes`, and each
    block costs one pass over the documents. The block size does not affect the result.

    Ties are broken by ascending doc_id, nulls last. Each row is a separate document or item, even if its id is
    duplicated or null. A null or empty text has no terms, so it never matches and does not count towards N. Very long
    texts are not split and need about 30 times their size in memory. Empty input returns no rows. Other columns are
    ignored.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = docs.sparkSession
    text = F.col("text").cast("string")
    docs = shrink_and_repartition_texts(
        docs.select(F.col("doc_id").cast("bigint"), text)
    )
    items = write_to_staging(
        items.select("item_id", text, F.monotonically_increasing_id().alias("item_no"))
    )
    hits_path = create_scratch_folder(spark, "hits")
    for block in _blocks(items, k, block_bytes):
        with scratch_scope():
            _search_block(docs, block, k, scoring).write.mode("append").parquet(
                hits_path
            )
    hits = spark.read.schema(f"{_HIT_SCHEMA}, rank int").parquet(hits_path)
    return hits.join(items.drop("text"), "item_no").select(
        "item_id", "rank", "doc_id", "score"
    )


def _blocks(items: DataFrame, k: int, block_bytes: int) -> Iterator[pa.Table]:
    """Yield blocks of item_no and text. Including its hits, a block exceeds `block_bytes` by at most one item."""
    item_sizes = items.select(
        "item_no",
        (estimate_row_bytes() + k * _HIT_BYTES).alias("size"),
        F.lit(0).alias("all"),
    )
    total_bytes = item_sizes.agg(F.sum("size")).first()[0] or 0
    if total_bytes <= block_bytes:
        items_with_block = items.withColumn("block", F.lit(0))
    else:
        offsets = aggregate_preceding_rows(
            item_sizes, ["all"], ["item_no"], start=(F.sum, F.col("size"))
        )
        block_assignments = offsets.select(
            "item_no", F.floor(F.zeroifnull("start") / block_bytes).alias("block")
        )
        items_with_block = write_to_staging(
            items.join(block_assignments, "item_no").sortWithinPartitions("block")
        )
    for block_no in range(math.ceil(total_bytes / block_bytes)):
        if len(
            block := items_with_block.filter(F.col("block") == block_no)
            .select("item_no", "text")
            .toArrow()
        ):
            yield block


def _search_block(docs: DataFrame, block: pa.Table, k: int, scoring: Bm25) -> DataFrame:
    sc, (terms, item_lengths) = docs.sparkSession.sparkContext, split_terms(
        block["text"]
    )
    vocabulary = terms.unique().sort()
    vectors = write_to_staging(
        docs.mapInArrow(
            partial(restricted_vectors, vocabulary=sc.broadcast(vocabulary)),
            _VECTOR_SCHEMA,
        )
    )
    n_docs, n_terms, doc_freqs = _compute_corpus_stats(vectors, len(vocabulary))

    idf = np.array(
        [
            math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1)))
            for n in doc_freqs.tolist()
        ],
        np.int64,
    )
    term_ids, term_freqs = count_vocabulary_terms(terms, item_lengths, vocabulary)
    item_weights = to_list_array(
        idf[term_ids.values.to_numpy()] * term_freqs.values.to_numpy(), term_ids.offsets
    )
    item_vectors = pa.record_batch(
        {
            "item_no": block["item_no"].to_numpy(),
            "terms": term_ids,
            "weights": item_weights,
        }
    )
    query_broadcast = sc.broadcast(
        (
            item_vectors.filter(item_lengths > 0),
            np.argsort(np.argsort(-doc_freqs, kind="stable")),
        )
    )

    b = scoring.length_share
    length_norm = F.expr(
        f"{100 - b} + (n_terms * {b * n_docs}BD) div {max(n_terms, 1)}L"
    ).alias("m")
    matching_docs = vectors.filter(F.size("terms") > 0).select(
        "doc_id", length_norm, "terms", "tfs"
    )
    hits = matching_docs.mapInArrow(
        partial(
            best_documents, shared=query_broadcast, k=k, saturation=scoring.saturation
        ),
        _HIT_SCHEMA,
    )
    rank_window = Window.partitionBy("item_no").orderBy(
        F.desc("score"), F.asc_nulls_last("doc_id")
    )
    return hits.withColumn("rank", F.row_number().over(rank_window)).filter(
        F.col("rank") <= k
    )


def _compute_corpus_stats(
    vectors: DataFrame, vocabulary_size: int
) -> tuple[int, int, np.ndarray]:
    """Return the non-empty document count (N), the total term count (L) and each term's document frequency."""
    n_docs, n_terms = vectors.agg(
        F.count_if(F.col("n_terms") > 0), F.zeroifnull(F.sum("n_terms"))
    ).first()
    counts = (
        vectors.select(F.explode("terms").alias("term"))
        .groupBy("term")
        .count()
        .toArrow()
    )
    doc_freqs = np.zeros(vocabulary_size, np.int64)
    doc_freqs[counts["term"].to_numpy()] = counts["count"].to_numpy()
    return n_docs, n_terms, doc_freqs
