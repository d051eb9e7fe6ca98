"""Predefined reports over a folder of corpus tables. Each report is a function of (spark, folder)."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postsieve.llm.bpe import BpeTokenizer
from postsieve.llm.conversations import prefix_trie
from postsieve.llm.embeddings import find_near_duplicate_vectors
from postsieve.llm.extraction import generate_synthetic_examples, fit_extractor
from postsieve.llm.mixing import MixConfig, letter_ratio, plan_mix
from postsieve.llm.ngram_join import find_near_duplicate_groups
from postsieve.llm.packing import split_into_pieces, pack_pieces
from postsieve.llm.quality import QualityModel, fit_quality_model
from postsieve.llm.search import search
from postsieve.llm.secrets import find_secrets
from postsieve.llm.shards import write_training_shards
from postsieve.llm.substrings import remove_repeated_passages
from postsieve.sources.scratch import create_scratch_folder

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
MIX_CONFIG = MixConfig(weights=(3, 1, 2), budget=1.5, max_epochs=2)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def is_held_out() -> Column:
    """Return true for the third of documents whose labels are held out for evaluation. A null doc_id has no label."""
    return F.equal_null(F.crc32(F.col("doc_id").cast("string")) % 3, F.lit(1))


def quality_model(docs: DataFrame, folder: str) -> QualityModel:
    """Fit a quality classifier for `docs` on the folder's labels, excluding the held-out set."""
    return fit_quality_model(
        docs, read_table(docs.sparkSession, folder, "labels").filter(~is_held_out())
    )


def mixing_quality_score() -> Column:
    """Return a sampling weight that is about four times as high for prose as for text that is one-third symbols."""
    return letter_ratio(F.col("text")) ** 4


def build_token_report(docs: DataFrame) -> DataFrame:
    """Return doc_id, n_tokens, digests of the token ids and of the decoded text, and the token ids."""
    return (
        BpeTokenizer.load(docs.sparkSession, WORD_TOKENIZER)
        .round_trip(docs)
        .select(
            "doc_id",
            F.size("ids").cast("bigint").alias("n_tokens"),
            "ids_sha256",
            F.sha2("decoded", 256).alias("decoded_sha256"),
            "ids",
        )
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's count of words in previously seen 20-word passages and a digest of the remaining text."""
    deduplicated = remove_repeated_passages(read_table(spark, folder, "documents"))
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main content of each page, removing menus, ads, comments and markup."""
    return fit_extractor(generate_synthetic_examples(spark)).extract(
        read_table(spark, folder, "pages")
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability of being high quality and whether its label was held out from training."""
    docs = read_table(spark, folder, "documents")
    scored = quality_model(docs, folder).score(docs)
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    return build_token_report(read_table(spark, folder, "documents")).drop("ids")


def training_order(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to a scratch folder as shuffled token shards and return the sequence index."""
    tokenizer = BpeTokenizer.load(spark, BYTE_TOKENIZER)
    output_path = f"{create_scratch_folder(spark, 'shards')}/tokens"
    return write_training_shards(
        read_table(spark, folder, "documents"), tokenizer, output_path
    ).index(spark)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the words taken per document for a mix 1.5 times the corpus size, with source weights cycling 3, 1, 2."""
    return plan_mix(
        read_table(spark, folder, "documents"), MIX_CONFIG, mixing_quality_score()
    )


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the secrets in each document.

    Returns counts by kind, a digest of the full-match spans of the known formats, and all spans as kind:start:end.
    """

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("spans", lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    return find_secrets(read_table(spark, folder, "documents"), with_names=True).select(
        "doc_id",
        *map(count_spans, ("assign", "access", "hex")),
        F.sha2(
            format_spans(F.filter("spans", lambda span: span["kind"] != "random")), 256
        ).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        count_spans("random"),
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group, using a Jaccard threshold of 0.75 on five-word shingles."""
    groups = find_near_duplicate_groups(
        read_table(spark, folder, "documents"), count_links=False
    )
    return groups.select("doc_id", "n_shingles", "component_id")


def near_duplicate_links(spark: SparkSession, folder: str) -> DataFrame:
    """Return `near_duplicate_documents` plus each document's direct link count, which is slower for large clusters."""
    groups = find_near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.select("doc_id", "n_shingles", "component_id", "n_links")


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's near-duplicate group (same label, cosine similarity >= 0.93) and whether it is kept."""
    return find_near_duplicate_vectors(read_table(spark, folder, "embeddings"))


def conversation_trie(spark: SparkSession, folder: str) -> DataFrame:
    """Return conversation, child and leaf counts per distinct conversation prefix, and the words saved by sharing."""
    return (
        prefix_trie(read_table(spark, folder, "conversations"))
        .with_end_digests()
        .drop("words")
    )


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten documents that best match each benchmark item's terms, as the likeliest contamination sources."""
    return search(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document piece in the packed 2,048-token sequences, with a checksum of its ids."""
    pieces = split_into_pieces(
        read_table(spark, folder, "documents"),
        BpeTokenizer.load(spark, BYTE_TOKENIZER),
        end_id=0,
    )
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("tokens")).drop("tokens"))
