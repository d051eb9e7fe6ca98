"""Vectors with one value per term, used for weights and gradients in iterative training.

If the vocabulary can be broadcast, a vector is a NumPy array in term_id order. Otherwise it is a `TableVector`,
a column of a distributed table that supports the same arithmetic, so each algorithm is implemented only once.
"""

import operator
from collections.abc import Sequence
from itertools import count
from typing import NamedTuple
from weakref import WeakValueDictionary

import numpy as np
from numpy.lib.mixins import NDArrayOperatorsMixin
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postsieve.session import fixed_partitioning
from postsieve.sources.scratch import checkpoint

_UFUNC_TO_COLUMN_OP = {
    np.add: operator.add,
    np.subtract: operator.sub,
    np.multiply: operator.mul,
    np.divide: operator.truediv,
    np.negative: operator.neg,
    np.log: F.log,
}


class TermBlocks(NamedTuple):
    """Block layout: arrays of `size` consecutive term ids, hashed by `term_block` into `partitions` partitions."""

    size: int
    partitions: int


class VectorTable:
    """Backing table for the vectors of one fit, which are expressions over its columns. `rows` has every term_id."""

    def __init__(self, rows: DataFrame):
        self.rows = rows
        self._layout: TermBlocks | None = None
        self._in_use: WeakValueDictionary[str, TableVector] = WeakValueDictionary()
        self._numbers = count()

    def vector(self, column: Column) -> "TableVector":
        return self._in_use.setdefault(
            f"vector_{next(self._numbers)}", TableVector(self, column)
        )

    def in_blocks(self, layout: TermBlocks, **vectors: "TableVector") -> DataFrame:
        """Return `term_block` and one array column per vector. Needs no shuffle once the table is stored in this layout."""
        rows = self.rows
        if layout != self._layout:
            rows = rows.withColumn("term_block", F.expr(f"term_id div {layout.size}"))
            rows = rows.repartition(layout.partitions, "term_block")
        entry = F.struct(
            "term_id", *(vector.column.alias(name) for name, vector in vectors.items())
        )
        blocks = rows.groupBy("term_block").agg(
            F.sort_array(F.collect_list(entry)).alias("entries")
        )
        return blocks.select(
            "term_block", *(F.col("entries")[name].alias(name) for name in vectors)
        )

    def extend(self, layout: TermBlocks, blocks: DataFrame) -> list["TableVector"]:
        """Add and return a vector for each array column of the materialized `blocks`, zero-padding missing or short arrays.

        All vectors still referenced are also checkpointed, so neither the table nor its query plan keeps growing.
        """
        live_vectors = dict(self._in_use)
        new_columns = [name for name in blocks.columns if name != "term_block"]
        with fixed_partitioning(blocks.sparkSession):
            checkpointed = checkpoint(self.in_blocks(layout, **live_vectors))
        # A join would square Spark's size estimate for the table on every call, until computing it stalls training.
        merged = checkpointed.unionByName(blocks, allowMissingColumns=True).groupBy(
            "term_block"
        )
        merged = merged.agg(
            *(
                F.coalesce(F.first(name, True), F.array()).alias(name)
                for name in (*live_vectors, *new_columns)
            )
        )
        entries = merged.select(
            "term_block",
            F.posexplode_outer(F.arrays_zip(*live_vectors, *new_columns)).alias(
                "place", "entry"
            ),
        )
        term_id = (F.col("term_block") * layout.size + F.col("place")).alias("term_id")
        self.rows, self._layout = (
            entries.select("term_block", term_id, "entry.*"),
            layout,
        )
        for name, vector in live_vectors.items():
            vector.column = F.col(name)
        return [self.vector(F.zeroifnull(name)) for name in new_columns]


class TableVector(NDArrayOperatorsMixin):
    """A distributed vector supporting + - * / and `np.log`, with scalars and other vectors of the same table."""

    def __init__(self, table: VectorTable, column: Column):
        self.table, self.column = table, column

    def __array_ufunc__(self, ufunc, method, *inputs, **kwargs):
        if ufunc not in _UFUNC_TO_COLUMN_OP or method != "__call__" or kwargs:
            return NotImplemented
        columns = (
            value.column if isinstance(value, TableVector) else F.lit(float(value))
            for value in inputs
        )
        return self.table.vector(_UFUNC_TO_COLUMN_OP[ufunc](*columns))


TermVector = np.ndarray | TableVector


def totals(vectors: Sequence[TermVector]) -> np.ndarray:
    """Sum each vector over all terms, in one pass."""
    if isinstance(vectors[0], np.ndarray):
        return np.array([vector.sum() for vector in vectors])
    return np.array(
        vectors[0]
        .table.rows.agg(*(F.zeroifnull(F.sum(vector.column)) for vector in vectors))
        .first()
    )
