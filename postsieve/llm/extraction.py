"""Extract the main text of web pages with gradient-boosted trees over their DOM nodes.

The model predicts whether a node contains main text from its subtree's density, its attribute tokens, its depth and
how it compares with its siblings. Dynamic programming over the DOM then finds the most likely consistent labelling, so
a paragraph inside a rejected sidebar is never selected. Extraction runs per partition and needs no shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postsieve.functions.chance import DEFAULT_SEED, draw
from postsieve.llm.kernels.arrays import GOLDEN_RATIO_64, mix
from postsieve.llm.kernels.dom import DomForest
from postsieve.llm.kernels.layouts import generate_page
from postsieve.llm.kernels.page_nodes import (
    has_text,
    extract_main_texts,
    compute_node_features,
    compute_node_labels,
)
from postsieve.llm.kernels.trees import BoostedTrees, fit_trees
from postsieve.llm.kernels.words import iter_text_slices


@dataclass(frozen=True)
class Extractor:
    trees: BoostedTrees

    def extract(self, pages: DataFrame) -> DataFrame:
        """Return page_id, url, text and n_chars (text length in code points) for every row of (page_id, url, html).

        The text consists of the selected blocks in document order, with character references decoded and whitespace
        collapsed. It is empty for null html and for pages without an article. Scripts, styles, form controls and hidden
        elements are always excluded. Null and duplicate ids pass through, and other columns are ignored. A node whose
        score is exactly on the decision boundary is excluded, and ties between children go to the last one. Even very
        long pages are parsed in full, using about 1 KB of memory per block. Empty input produces empty output.
        """
        trees = self.trees

        def extract_batches(batches):
            for batch in batches:
                for row_slice in iter_text_slices(batch["html"], 1 << 20):
                    texts = extract_main_texts(
                        DomForest(batch["html"][row_slice].to_pylist()), trees
                    )
                    yield batch[row_slice].drop_columns("html").append_column(
                        "text", pa.array(texts, pa.string())
                    )

        rows = pages.select(
            F.col("page_id").cast("bigint"),
            F.col("url").cast("string"),
            F.col("html").cast("string"),
        )
        extracted = rows.mapInArrow(
            extract_batches, "page_id bigint, url string, text string"
        )
        return extracted.withColumn("n_chars", F.length("text").cast("bigint"))


def generate_synthetic_examples(
    spark: SparkSession, n_pages: int = 1500, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate (html, text) training examples in common page layouts, to replace or supplement labelled pages."""

    def generate_batches(batches):
        for batch in batches:
            html, text = zip(
                *(
                    generate_page(f"{seed}:{page_id}")
                    for page_id in batch["id"].to_pylist()
                )
            )
            yield pa.record_batch({"html": html, "text": text})

    return spark.range(n_pages).mapInArrow(generate_batches, "html string, text string")


def fit_extractor(
    examples: DataFrame,
    max_nodes: int = 100_000,
    n_trees: int = 60,
    depth: int = 6,
    seed: int = DEFAULT_SEED,
) -> Extractor:
    """Train on pages (html) and their main text (text), using a deterministic sample of at most `max_nodes` nodes."""

    def label_nodes(batches):
        for batch in batches:
            for row_slice in iter_text_slices(batch["html"]):
                pages = batch[row_slice]
                forest = DomForest(pages["html"].to_pylist())
                nodes = np.flatnonzero(has_text(forest))
                page_indices = np.searchsorted(forest.roots, nodes, "right") - 1
                node_offsets = (nodes - np.array(forest.roots)[page_indices]).view(
                    np.uint64
                )
                sample_keys = mix(
                    pages["luck"].to_numpy().view(np.uint64)[page_indices]
                    + node_offsets * GOLDEN_RATIO_64
                ).view(np.int64)
                features = pa.array(
                    [row.tobytes() for row in compute_node_features(forest)[nodes]],
                    pa.binary(),
                )
                is_main = compute_node_labels(forest, pages["text"].to_pylist())[nodes]
                yield pa.record_batch(
                    {"luck": sample_keys, "is_main": is_main, "features": features}
                )

    pages = examples.select(
        "html", "text", draw(F.col("html"), seed, "extractor").alias("luck")
    )
    nodes = pages.mapInArrow(
        label_nodes, "luck bigint, is_main boolean, features binary"
    )
    sample = nodes.orderBy("luck", "is_main").limit(max_nodes).toArrow()
    if not len(sample):
        raise ValueError("there is no page with text to learn from")
    features = np.frombuffer(
        b"".join(sample["features"].to_pylist()), np.float32
    ).reshape(len(sample), -1)
    return Extractor(
        fit_trees(features, sample["is_main"].to_numpy(), n_trees, depth, seed)
    )
