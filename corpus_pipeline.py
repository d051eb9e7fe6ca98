"""Pipeline from raw documents to a tokenized training mix: filter, deduplicate, redact, mix and encode.

Each stage is a function of (spark, docs, sf_dir), where sf_dir is the directory of the corpus tables. All stages but
the last preserve the input schema, including extra columns. No stage truncates long texts, and empty input yields
empty output. Null ids and texts, ties and duplicate rows are handled as documented by each stage's operator.
"""

from pyspark.sql import DataFrame, SparkSession

from postsieve.llm.mixing import mix_documents
from postsieve.llm.ngram_join import drop_near_duplicates
from postsieve.llm.queries import (
    MIX_CONFIG,
    WORD_TOKENIZER,
    mixing_quality_score,
    quality_model,
    read_table,
    build_token_report,
)
from postsieve.llm.secrets import redact_secrets
from postsieve.llm.staging import run_stages


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on the labels in `sf_dir`."""
    return quality_model(docs, sf_dir).keep_good(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret with a placeholder. No documents are dropped."""
    return redact_secrets(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target proportion. Repeated documents keep their doc_id."""
    return mix_documents(docs, MIX_CONFIG, mixing_quality_score())


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token ids, token count and digests of each row in the mix. Repeated documents are encoded once."""
    return build_token_report(docs)


STAGES = [
    ("quality", filter_by_quality),
    ("near_duplicates", deduplicate),
    ("secrets", redact),
    ("mix", mix),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir`.

    If `output` is set, an interrupted run resumes where it stopped, unless documents, labels or settings have changed.
    """
    dependencies = (
        read_table(spark, sf_dir, "labels"),
        MIX_CONFIG,
        mixing_quality_score(),
        WORD_TOKENIZER,
    )
    return run_stages(
        STAGES, read_table(spark, sf_dir, "documents"), sf_dir, output, dependencies
    )
