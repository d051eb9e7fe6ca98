"""Loading and preprocessing helpers shared by the queries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsieve.functions.labels import HAM, SPAM
from postsieve.operators.joins import Lookup
from postsieve.operators.segmentation import (
    Segmenter,
    build_han_segmenter,
    build_whitespace_bags,
)
from postsieve.sources.scratch import spill
from postsieve.sources.tables import Corpus


def build_word_segmenter(corpus: Corpus) -> Segmenter:
    """Build the segmenter for the TF-IDF models, which keeps stop words."""
    return build_han_segmenter(corpus.lexicon)


def build_term_segmenter(corpus: Corpus) -> Segmenter:
    """Build the segmenter for the log-odds classifier, which drops stop words."""
    return build_han_segmenter(corpus.lexicon, corpus.stop_list)


def texts(corpus: Corpus, collection: str) -> DataFrame:
    """Return mail_id and text for every mail in the collection."""
    return corpus.mail(collection).select("mail_id", "text")


def load_labeled_texts(corpus: Corpus, collection: str) -> DataFrame:
    """Return mail_id, label and text for the mails with a valid label."""
    return corpus.labeled(collection).select("mail_id", "label", "text")


def build_document_bags(corpus: Corpus) -> DataFrame:
    """Materialize doc_id, bag and label for every space-separated document. Low quality is treated as spam."""
    label = (
        F.when(F.col("quality") == 0, SPAM)
        .when(F.col("quality") == 1, HAM)
        .alias("label")
    )
    label_lookup = Lookup.of(
        corpus.table("labels").select("doc_id", label).dropna(), "doc_id"
    )
    return spill(
        build_whitespace_bags(corpus.table("documents")).join(
            label_lookup.join_side, "doc_id", "left"
        )
    )
