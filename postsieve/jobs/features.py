"""Publish count and TF-IDF features for use by any `pyspark.ml` estimator."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsieve.operators.bags import bag_of_words
from postsieve.operators.ensemble import TrainingConfig
from postsieve.operators.features import Vocabulary
from postsieve.operators.segmentation import build_han_segmenter
from postsieve.operators.term_stats import count_terms
from postsieve.session import run_concurrently
from postsieve.sources.scratch import scratch_scope
from postsieve.sources.store import Store
from postsieve.sources.tables import Corpus


@scratch_scope()
def featurize(
    corpus: Corpus, output: str, config: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Publish `vocabulary`, fitted on labeled training mail only, and publish and return `features`.

    `features` has one row per mail with split, mail_id, label, words and the sparse vectors counts and tfidf.
    A mail with no vocabulary terms gets zero vectors.
    """
    segmenter = build_han_segmenter(corpus.lexicon)
    stats = count_terms(segmenter.bags(config.sample(corpus.splits("train"))))
    vocabulary = Vocabulary.fit(stats, config.min_count)
    bags = segmenter.words(corpus.splits()).withColumn(
        "bag", bag_of_words(F.col("words"))
    )

    store = Store(corpus.spark, output)
    features, _ = run_concurrently(
        corpus.spark,
        lambda: store.put("features", vocabulary.vectorize(bags)),
        lambda: store.put("vocabulary", vocabulary.terms.table),
    )
    store.commit(vocabulary_size=vocabulary.size)
    return features


def explode_features(features: DataFrame) -> DataFrame:
    """Explode a feature table to one row per mail and term: split, mail_id, term_id, label, n, tfidf."""
    counts = F.unwrap_udt("counts")
    tfidf = F.unwrap_udt("tfidf")
    zipped = F.arrays_zip(counts["indices"], counts["values"], tfidf["values"])
    entries = F.inline(zipped).alias("term_id", "n", "value")
    exploded = features.select("split", "mail_id", "label", entries)
    return exploded.select(
        "split",
        "mail_id",
        "term_id",
        "label",
        F.col("n").cast("bigint"),
        F.col("value").alias("tfidf"),
    )
