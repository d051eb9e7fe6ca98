"""Bag-of-words operators. An email's `bag` is an array of (term, n) structs sorted by code point.

Storing all of an email's terms in one row lets per-email operations run without a shuffle.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from postsieve.kernels.bags import count_hashed_terms, look_up_terms
from postsieve.operators.joins import Lookup
from postsieve.sources.scratch import spill

HASH_BUCKETS = 1 << 18


def bag_type(term_type: str = "string") -> str:
    return f"array<struct<term: {term_type}, n: bigint>>"


def bag_of_words(words: Column) -> Column:
    """Build a bag from an array of words in the JVM, by sorting and run-length encoding it.

    The result is a single-row generator expression, so it must be a top-level column. This stops Spark from inlining
    it into downstream filters, or into Python UDF arguments, where it cannot evaluate nested lambdas.
    """

    def run_length_encode(sorted_words: Column) -> Column:
        def build_entries(ends: Column) -> Column:
            def build_entry(end: Column, run_index: Column) -> Column:
                run_length = end - F.coalesce(F.get(ends, run_index - 1), F.lit(-1))
                return F.struct(
                    sorted_words[end].alias("term"),
                    run_length.cast("bigint").alias("n"),
                )

            return F.transform(ends, build_entry)

        indices = F.sequence(F.lit(0), F.size(sorted_words))
        run_ends = F.filter(
            indices,
            lambda i: ~F.get(sorted_words, i).eqNullSafe(F.get(sorted_words, i + 1)),
        )
        return F.transform(F.array(run_ends), build_entries)[0]

    # Transforming a single-element array evaluates that element once, however often the function references it.
    return F.explode(F.transform(F.array(F.sort_array(words)), run_length_encode))


def hash_bags(mails: DataFrame, buckets: int = HASH_BUCKETS) -> DataFrame:
    """Replace `words` with a `bag` whose terms are hash bucket indices (feature hashing).

    A model trained on hashed bags stores no words and has at most one row per bucket.
    """

    @F.arrow_udf(bag_type("int"))
    def hash_and_count(word_lists: pa.Array) -> pa.Array:
        return count_hashed_terms(word_lists, buckets)

    return mails.withColumn("bag", hash_and_count("words")).drop("words")


def total_term_count(bag: Column) -> Column:
    """Return the sum of the term counts in a bag."""
    return F.aggregate(bag["n"], F.lit(0).cast("bigint"), lambda total, n: total + n)


def get_mail_columns(bags: DataFrame) -> list[str]:
    """Return all column names except `bag`. Together these columns must uniquely identify the email."""
    return [name for name in bags.columns if name != "bag"]


def explode_bags(bags: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Return one row per bag entry. With `keep_empty`, an empty bag yields one row with null entry fields."""
    # For a non-outer explode, Spark infers a non-empty filter that would tokenize every text a second time.
    exploded = bags.select(*get_mail_columns(bags), F.inline_outer("bag"))
    return exploded if keep_empty else exploded.filter(F.col("n").isNotNull())


def join_bag_terms(
    bags: DataFrame, terms: Lookup, fields: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join each bag's entries to a term lookup table ('inner' or 'left'), keeping only `fields` in each entry.

    All emails are retained and entry order is preserved. Shuffles only if the table is too large to broadcast.
    """
    types = {
        column.name: column.dataType
        for column in (*terms.table.schema, *bags.schema["bag"].dataType.elementType)
    }
    joined_type = ArrayType(
        StructType([StructField(name, types[name]) for name in fields])
    )
    if terms.is_small:
        broadcast_terms = terms.broadcast_columns

        @F.arrow_udf(joined_type)
        def join_terms(batch: pa.Array) -> pa.Array:
            return look_up_terms(batch, broadcast_terms.value, fields, how == "left")

        return bags.withColumn("bag", join_terms("bag"))

    bags = spill(bags.withColumn("_row", F.monotonically_increasing_id()))
    entries = terms.attach(explode_bags(bags.select("_row", "bag")), how)
    sorted_entries = F.sort_array(
        F.collect_list(F.struct("term", F.struct(*fields).alias("entry")))
    )["entry"]
    regrouped = bags.drop("bag").join(
        entries.groupBy("_row").agg(sorted_entries.alias("bag")), "_row", "left"
    )
    return regrouped.withColumn(
        "bag", F.coalesce("bag", F.array()).cast(joined_type)
    ).drop("_row")
