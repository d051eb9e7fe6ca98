"""The indexed vocabulary and TF-IDF features, as rows or as sparse vectors.

Results differ from `pyspark.ml`: CountVectorizer prunes by document frequency rather than total
occurrences, and IDF applies smoothing.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postsieve.kernels.bags import build_sparse_vectors
from postsieve.operators.bags import (
    join_bag_terms,
    get_mail_columns,
    explode_bags,
    total_term_count,
)
from postsieve.operators.joins import Lookup
from postsieve.operators.ordering import add_row_numbers
from postsieve.operators.scoring import validate_tf_mode
from postsieve.operators.term_stats import MIN_COUNT, TermStats
from postsieve.operators.term_vectors import TermVector, VectorTable
from postsieve.sources.scratch import checkpoint


@dataclass(frozen=True)
class Vocabulary:
    """A term index. `terms` has columns term, term_id, cf, df and idf; term_id is zero-based, in code point order."""

    terms: Lookup

    @classmethod
    def fit(
        cls, stats: TermStats, min_count: int = MIN_COUNT, id_type: str = "int"
    ) -> "Vocabulary":
        candidates = stats.terms.select(
            stats.cf.alias("cf"),
            stats.df.alias("df"),
            stats.idf(min_count).alias("idf"),
        )
        indexed, size = add_row_numbers(
            candidates.table.filter(F.col("idf").isNotNull()), ["term"], "term_id"
        )
        table = indexed.select(
            "term", F.col("term_id").cast(id_type), "cf", "df", "idf"
        )
        return cls(Lookup(table, ("term",), size, candidates.size_bytes))

    @property
    def size(self) -> int:
        return self.terms.rows

    def tfidf(self, bags: DataFrame, tf_mode: str = "count") -> DataFrame:
        """Return one row per email and in-vocabulary term, with term, term_id, n, tf and tfidf.

        `tf_mode` sets tf to the raw count ('count'), the fraction of the email's in-vocabulary words ('rate')
        or 1 ('binary'). If the vocabulary is too large to broadcast, `bags` is read twice.
        """
        validate_tf_mode(tf_mode)
        if tf_mode == "rate":
            in_vocab = join_bag_terms(
                bags,
                self.terms.select("term_id", "idf"),
                ["term", "n", "term_id", "idf"],
            )
            rows = explode_bags(
                in_vocab.withColumn("total", total_term_count(F.col("bag")))
            )
            tf = F.col("n") / F.col("total")
        else:
            rows = self.terms.select("term_id", "idf", "df").attach(
                explode_bags(bags), "inner", demand=F.col("df")
            )
            tf = F.col("n") if tf_mode == "count" else F.lit(1)
        feature_cols = tf.cast("double").alias("tf"), (tf * F.col("idf")).alias("tfidf")
        return rows.select(
            *get_mail_columns(bags), "term", "term_id", "n", *feature_cols
        )

    def index(self, bags: DataFrame) -> DataFrame:
        """Map each `bag` to its in-vocabulary entries (term_id, n, idf), sorted by term_id. All emails are retained."""
        return join_bag_terms(
            bags, self.terms.select("term_id", "idf"), ["term_id", "n", "idf"]
        )

    def vectorize(self, bags: DataFrame) -> DataFrame:
        """Replace `bag` with the sparse `pyspark.ml` vectors `counts` and `tfidf`. All emails are retained."""
        size = self.size

        @F.arrow_udf(StructType().add("counts", VectorUDT()).add("tfidf", VectorUDT()))
        def to_vectors(batch: pa.Array) -> pa.Array:
            return build_sparse_vectors(batch, size)

        return (
            self.index(bags)
            .withColumn("bag", to_vectors("bag"))
            .select(*get_mail_columns(bags), "bag.*")
        )

    def vectors(self, lookup: Lookup, *values: Column) -> list[TermVector]:
        """Evaluate each of `values` on `lookup` as a term vector, filling nulls with 0.

        Only vectors returned by the same call can be combined.
        """
        names = [f"value_{position}" for position in range(len(values))]
        value_cols = [
            F.coalesce(value.cast("double"), F.lit(0.0)).alias(name)
            for name, value in zip(names, values)
        ]
        if lookup is self.terms:
            rows = lookup.table.select("term_id", *value_cols)
        elif self.terms.is_small:
            rows = (
                lookup.select(*value_cols)
                .table.join(self.terms.join_side, "term")
                .select("term_id", *names)
            )
        else:
            rows = self.terms.table.join(
                lookup.select(*value_cols).join_side, "term", "left"
            ).select("term_id", *names)
        if not self.terms.is_small:
            vector_table = VectorTable(checkpoint(rows))
            return [vector_table.vector(F.zeroifnull(name)) for name in names]
        collected = rows.toArrow().sort_by("term_id")
        return [collected[name].to_numpy() for name in names]

    def table_with(self, **weights: TermVector) -> DataFrame:
        """Return the vocabulary table with one extra column per vector. This is the inverse of `vectors`."""
        if not self.terms.is_small:
            return self.terms.table.join(self.with_weights(**weights).table, "term")
        weights_table = pa.table(
            {"term_id": np.arange(self.size, dtype=np.int32), **weights}
        )
        return self.terms.table.sparkSession.createDataFrame(weights_table).join(
            self.terms.join_side, "term_id"
        )

    def with_weights(self, **weights: TermVector) -> Lookup:
        """Return the vectors as a lookup table keyed by term."""
        if self.terms.is_small:
            table = self.table_with(**weights).select("term", *weights)
            return replace(
                self.terms.select(*(F.lit(0.0).alias(name) for name in weights)),
                table=table,
            )
        rows = next(iter(weights.values())).table.rows
        rows = rows.select(
            "term_id", *(vector.column.alias(name) for name, vector in weights.items())
        )
        table = checkpoint(
            rows.join(self.terms.select("term_id").join_side, "term_id").select(
                "term", *weights
            )
        )
        return Lookup(
            table,
            ("term",),
            self.size,
            self.terms.size_bytes + 8 * self.size * len(weights),
        )
