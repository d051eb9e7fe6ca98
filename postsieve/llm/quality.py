"""A quality classifier that pools random-indexing word vectors per document and feeds a small calibrated network.

The word vectors are learned unsupervised from all documents, in a single pass that shuffles a fixed-size table per
task. Only the network is trained on a sample. Scoring requires no shuffle, and the model size (about 7 MB by default)
is independent of the corpus.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postsieve.functions.chance import DEFAULT_SEED, draw, is_sampled
from postsieve.llm.kernels.network import Network, train_network
from postsieve.llm.kernels.word_vectors import (
    NUM_BANDS,
    DIMENSIONS,
    NUM_FEATURES,
    SHAPE_SLOTS,
    WORD_SLOTS,
    pool_word_vectors,
    decode_band,
    sum_contexts,
)
from postsieve.llm.texts import row_hash
from postsieve.sources.scratch import checkpoint_with_aggregates

# The vectors are broadcast, and take 200 MB at this many slots.
MAX_WORD_SLOTS = 1 << 20
_TASKS_PER_SUM = 256
_BAND_SCHEMA = "band bigint, sums binary"
# Every Nth sampled row is held out from training and used for temperature scaling.
_CALIBRATION_STRIDE = 5


@dataclass(frozen=True)
class QualityModel:
    """A fitted quality classifier. Scores depend only on the text, and a null text is scored as an empty one.

    A very long text is pooled whole, using about 30 times its size in memory. Empty input returns no rows.
    """

    vectors: Broadcast
    network: Network

    def probability(self, text: Column) -> Column:
        """Return the probability, from 0 to 1, that the text is high quality."""
        vectors, network = self.vectors, self.network

        @F.arrow_udf("double")
        def predict_quality(texts: pa.Array) -> pa.Array:
            return pa.array(
                network.probabilities(pool_word_vectors(texts, vectors.value))
            )

        # Mark the UDF as nondeterministic so the optimizer does not re-evaluate it for each reference.
        return predict_quality.asNondeterministic()(text.cast("string"))

    def score(self, docs: DataFrame) -> DataFrame:
        """Return doc_id, score and predicted (1 if score >= 0.5) for every row. Other columns are ignored."""
        scored = docs.select("doc_id", self.probability(F.col("text")).alias("score"))
        return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))

    def keep_good(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows that score at least `threshold`, preserving all columns."""
        return docs.filter(self.probability(F.col("text")) >= threshold)


def learn_word_vectors(
    docs: DataFrame, seed: int = DEFAULT_SEED, word_slots: int = WORD_SLOTS
) -> np.ndarray:
    """Learn a unit vector per slot from the contexts of its words in all documents. Slots with no context are zero.

    More `word_slots` means fewer hash collisions between words. Each slot takes 192 bytes in the model and twice that
    in a task.
    """
    if not 0 < word_slots <= MAX_WORD_SLOTS or word_slots.bit_count() != 1:
        raise ValueError(
            f"word_slots must be a power of two up to {MAX_WORD_SLOTS}, not {word_slots}"
        )
    n_slots = word_slots + SHAPE_SLOTS

    def merge_sums(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        sums = sum(
            decode_band(part.as_buffer(), n_slots)
            for batch in batches
            for part in batch["sums"]
        )
        yield pa.record_batch({"band": [key[0].as_py()], "sums": [sums.tobytes()]})

    texts = docs.select(F.col("text").cast("string"))
    partial_sums = texts.mapInArrow(
        partial(sum_contexts, seed=seed, word_slots=word_slots), _BAND_SCHEMA
    )
    bucketed_sums = partial_sums.withColumn(
        "team", F.floor(F.spark_partition_id() / _TASKS_PER_SUM)
    )
    bands = (
        bucketed_sums.groupBy("band", "team")
        .applyInArrow(merge_sums, _BAND_SCHEMA)
        .groupBy("band")
        .applyInArrow(merge_sums, _BAND_SCHEMA)
    )
    sums = np.zeros((n_slots, DIMENSIONS))
    for band, encoded_sums in bands.collect():
        sums.reshape(NUM_BANDS, -1)[band] = decode_band(encoded_sums, n_slots)
    return (sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1)).astype(
        np.float32
    )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = 20_000,
    n_hidden: int = 48,
    steps: int = 1_500,
    seed: int = DEFAULT_SEED,
    word_slots: int = WORD_SLOTS,
) -> QualityModel:
    """Train the classifier on a deterministic sample of at most `max_training_rows` from `labels` (doc_id, quality).

    Labels other than 0 and 1, labels with no matching document and conflicting labels for a doc_id are dropped. Only
    one row is used per doc_id, so duplicates never displace other examples. Unless both classes are present, every text
    gets the same score, which is 0.5 if there are no labels. See `learn_word_vectors` for `word_slots`.
    """
    vectors = docs.sparkSession.sparkContext.broadcast(
        learn_word_vectors(docs, seed, word_slots)
    )

    @F.arrow_udf("binary")
    def extract_features(texts: pa.Array) -> pa.Array:
        return pa.array(
            [row.tobytes() for row in pool_word_vectors(texts, vectors.value)],
            pa.binary(),
        )

    doc_id = F.col("doc_id").cast("bigint").alias("doc_id")
    sample_key = draw(F.col("doc_id"), seed, "quality")
    texts = docs.select(doc_id, F.col("text").cast("string"))
    valid_labels = labels.select(doc_id, F.col("quality").try_cast("double")).filter(
        F.col("quality").isin(0, 1)
    )
    consistent_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.avg("quality").alias("quality"))
        .filter(F.col("quality").isin(0, 1))
    )
    matched_labels, stats = checkpoint_with_aggregates(
        consistent_labels.join(texts.select("doc_id").distinct(), "doc_id"),
        n=F.count("*"),
    )
    # Downsample first, so the single task that applies the final limit gets few labels regardless of partition count.
    fraction = min(2 * (max_training_rows + 50) / max(stats["n"], 1), 1)
    sampled_labels = (
        matched_labels.filter(is_sampled(F.col("doc_id"), fraction, seed))
        .orderBy(sample_key)
        .limit(max_training_rows)
    )
    examples = texts.join(F.broadcast(sampled_labels), "doc_id").select(
        sample_key.alias("luck"),
        row_hash(),
        "quality",
        extract_features("text").alias("features"),
    )
    unique_examples = examples.groupBy("luck", "quality").agg(
        F.min_by("features", "row_hash").alias("features")
    )
    sample = unique_examples.toArrow().sort_by(
        [("luck", "ascending"), ("quality", "ascending")]
    )

    features = np.frombuffer(
        b"".join(sample["features"].to_pylist()), np.float32
    ).reshape(-1, NUM_FEATURES)
    targets = sample["quality"].to_numpy()
    is_calibration = (
        np.arange(len(sample)) % _CALIBRATION_STRIDE == _CALIBRATION_STRIDE - 1
    )
    network = train_network(
        features[~is_calibration], targets[~is_calibration], n_hidden, steps, seed
    )
    return QualityModel(
        vectors, network.calibrated(features[is_calibration], targets[is_calibration])
    )
