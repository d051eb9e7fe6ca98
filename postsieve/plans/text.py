"""Queries for sampling, train/dev splitting, text cleaning and word segmentation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postsieve.functions import text
from postsieve.jobs.lexicon import adapt_lexicon, compare_segmenters
from postsieve.jobs.split import sample_collection, split_collection
from postsieve.operators.bags import explode_bags
from postsieve.operators.lexicon import discover_words
from postsieve.operators.segmentation import build_han_segmenter, build_whitespace_bags
from postsieve.operators.unseen_words import GuessingSegmenter, first_seen_guesses
from postsieve.plans.shared import build_term_segmenter, texts, build_word_segmenter
from postsieve.sources.scratch import create_scratch_folder
from postsieve.sources.tables import Corpus


def sample_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write a reproducible 1% sample of train mail, and flag whether each mail was sampled."""
    return sample_collection(
        Corpus(spark, folder).table("train_mail"),
        create_scratch_folder(spark, "sample"),
    )


def split_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Randomly split raw_mail into exactly 80% train and 20% dev, and write both as CSV."""
    return split_collection(
        spark, f"{folder}/raw_mail.parquet", create_scratch_folder(spark, "split")
    )


def clean_text(spark: SparkSession, folder: str) -> DataFrame:
    """Remove everything except basic Han characters from each train mail."""
    cleaned = (
        Corpus(spark, folder)
        .mail("train")
        .select("mail_id", text.clean_text(F.col("text")).alias("cleaned"))
    )
    return cleaned.withColumn("n_chars", F.length("cleaned").cast("bigint"))


def segment_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Segment each mail in every split into its most probable word sequence."""
    corpus = Corpus(spark, folder)
    return _format_segmented_words(
        build_word_segmenter(corpus).words(corpus.splits().drop("label"))
    )


def discover_new_words(spark: SparkSession, folder: str) -> DataFrame:
    """Find out-of-vocabulary words in train mail, such as slang and names, with supporting statistics for each."""
    corpus = Corpus(spark, folder)
    return discover_words(corpus.lexicon, texts(corpus, "train"))


def segment_with_new_words(spark: SparkSession, folder: str) -> DataFrame:
    """Segment train mail using the lexicon extended with the words from `discover_new_words`."""
    corpus = Corpus(spark, folder)
    lexicon = corpus.lexicon.unionByName(
        discover_new_words(spark, folder).select("word", "freq")
    )
    return _format_segmented_words(
        build_han_segmenter(lexicon).words(texts(corpus, "train"))
    )


def guessed_words(spark: SparkSession, folder: str) -> DataFrame:
    """List the out-of-vocabulary words that the segmenter guesses in dev or test mail but never in train mail."""
    corpus = Corpus(spark, folder)
    segmented = GuessingSegmenter(corpus.lexicon).words_and_guesses(
        corpus.splits().select("split", "text")
    )
    return first_seen_guesses(segmented, is_old=F.col("split") == "train")


def segmentation_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Hold out 10% of the lexicon's words and measure how well word guessing and discovery recover them on dev mail."""
    return compare_segmenters(
        Corpus(spark, folder), create_scratch_folder(spark, "segmenters")
    )


def lexicon_reestimate(spark: SparkSession, folder: str) -> DataFrame:
    """Re-estimate word frequencies on train mail and write the result as a lexicon table for segmentation."""
    return adapt_lexicon(Corpus(spark, folder), create_scratch_folder(spark, "lexicon"))


def term_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the terms in each train mail, excluding stop words."""
    corpus = Corpus(spark, folder)
    return explode_bags(build_term_segmenter(corpus).bags(texts(corpus, "train")))


def spaced_term_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the terms in each space-separated document, in the JVM and without a shuffle."""
    return explode_bags(build_whitespace_bags(Corpus(spark, folder).table("documents")))


def _format_segmented_words(segmented: DataFrame) -> DataFrame:
    return segmented.withColumns(
        {"words": F.array_join("words", " "), "n_words": F.size("words").cast("bigint")}
    )
