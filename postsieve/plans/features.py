"""Queries for vocabularies and term weights."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postsieve.jobs.features import explode_features, featurize
from postsieve.jobs.updates import add_to_term_stats
from postsieve.operators.features import Vocabulary
from postsieve.operators.segmentation import build_whitespace_bags
from postsieve.operators.term_stats import count_terms
from postsieve.plans.shared import load_labeled_texts, texts, build_word_segmenter
from postsieve.sources.models import load_term_stats
from postsieve.sources.scratch import create_scratch_folder, spill
from postsieve.sources.store import Store
from postsieve.sources.tables import Corpus


def build_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Assign ids to the terms that occur at least three times in labelled train mail, with cf, df and idf."""
    corpus = Corpus(spark, folder)
    return Vocabulary.fit(
        count_terms(
            build_word_segmenter(corpus).bags(load_labeled_texts(corpus, "train"))
        )
    ).terms.table


def featurize_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Write count and TF-IDF vectors for all splits, fitted on train, and return one row per vector entry."""
    return explode_features(
        featurize(Corpus(spark, folder), create_scratch_folder(spark, "features"))
    )


def tf_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Compute TF-IDF on dev with length-normalized term frequency, so that long mails don't dominate."""
    return _compute_dev_tfidf(Corpus(spark, folder), "rate")


def tf_binary(spark: SparkSession, folder: str) -> DataFrame:
    """Compute TF-IDF on dev with binary term frequency, so that repeating a word adds no weight."""
    return _compute_dev_tfidf(Corpus(spark, folder), "binary")


def vocabulary_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Merge raw_mail into the stored term statistics of train_mail, and map old term ids to new ones."""
    corpus = Corpus(spark, folder)
    store = Store(spark, create_scratch_folder(spark, "word-stats"))
    segmenter = build_word_segmenter(corpus)
    add_to_term_stats(store, "train_mail", corpus.labeled("train"), segmenter)
    old_term_ids = Vocabulary.fit(load_term_stats(store)).terms.select(
        F.col("term_id").alias("old_term_id")
    )
    add_to_term_stats(store, "raw_mail", corpus.labeled("raw"), segmenter)
    new_terms = Vocabulary.fit(load_term_stats(store)).terms.table
    return new_terms.join(old_term_ids.join_side, "term", "left").select(
        "term", "term_id", "old_term_id", "cf", "df", "idf"
    )


def spaced_text_tfidf(spark: SparkSession, folder: str) -> DataFrame:
    """Compute TF-IDF for whitespace-delimited documents, whose vocabulary grows with the corpus."""
    bags = spill(build_whitespace_bags(Corpus(spark, folder).table("documents")))
    # Use a dummy label so that every document is counted; the class does not affect the vocabulary.
    vocabulary = Vocabulary.fit(
        count_terms(bags.withColumn("label", F.lit(0))), id_type="bigint"
    )
    return vocabulary.tfidf(bags).select("doc_id", "term_id", "term", "n", "tfidf")


def _compute_dev_tfidf(corpus: Corpus, tf_mode: str) -> DataFrame:
    segmenter = build_word_segmenter(corpus)
    vocabulary = Vocabulary.fit(
        count_terms(segmenter.bags(load_labeled_texts(corpus, "train")))
    )
    return vocabulary.tfidf(segmenter.bags(texts(corpus, "dev")), tf_mode).select(
        "mail_id", "term_id", "tf", "tfidf"
    )
