"""Row numbers and running aggregates that avoid moving a whole table, or all rows of a key, into one task.

Rows are range-partitioned by their sort order. Each partition is processed independently, and only
one summary per partition is carried over to subsequent partitions.
"""

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postsieve.sources.scratch import checkpoint

# monotonically_increasing_id() stores the row's offset within its partition in this many low bits.
_PARTITION_OFFSET_BITS = 33


def add_row_numbers(
    df: DataFrame, order: Sequence[str], output_column: str, start: int = 0
) -> tuple[DataFrame, int]:
    """Add consecutive bigint row numbers from `start` as `output_column`. Return the result and its row count.

    `order` must be unique. `df` is read twice, first to sample the range boundaries.
    """
    partitioned = df.repartitionByRange(*order).sortWithinPartitions(*order)
    partitioned = checkpoint(
        partitioned.withColumn(output_column, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(output_column, _PARTITION_OFFSET_BITS).cast("int")
    sizes = dict(partitioned.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(n, 0) for n in range(max(sizes, default=0))), initial=start
    )
    offset = F.expr(f"array({', '.join(f'{n}L' for n in offsets)})")[partition_id]
    return partitioned.withColumn(
        output_column, offset + F.col(output_column) % (1 << _PARTITION_OFFSET_BITS)
    ), sum(sizes.values())


def aggregate_preceding_rows(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    **aggregates: tuple[Callable, Column],
) -> DataFrame:
    """Add aggregates over the rows of the same `by` group that strictly precede each row in `order`.

    Each aggregate is a pair such as `(F.sum, column)`; the function must be sum, min or max. The
    result is null for a group's first row. `by` must not be null and `order` must be unique within
    a group. `df` is read twice, first to sample the range boundaries.
    """
    partitioned = checkpoint(
        df.repartitionByRange(*by, *order).withColumn("_range", F.spark_partition_id())
    )
    group_keys = ["_range", *by]
    partials = partitioned.groupBy(*group_keys).agg(
        *(agg_fn(value).alias(name) for name, (agg_fn, value) in aggregates.items())
    )

    preceding_partitions = (
        Window.partitionBy(*by)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry = F.struct(
        *(
            agg_fn(name).over(preceding_partitions).alias(name)
            for name, (agg_fn, _) in aggregates.items()
        )
    )
    # Only a partition's first group can start in an earlier partition, so this has at most one row per partition.
    carry_df = (
        partials.select(
            *group_keys,
            carry.alias("_carry"),
            F.count("*").over(preceding_partitions).alias("_earlier"),
        )
        .filter(F.col("_earlier") > 0)
        .drop("_earlier")
    )

    preceding_rows = (
        Window.partitionBy(*group_keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    local_df = partitioned.withColumns(
        {
            name: agg_fn(value).over(preceding_rows)
            for name, (agg_fn, value) in aggregates.items()
        }
    )
    combiners = {
        F.sum: lambda a, b: F.coalesce(a + b, a, b),
        F.min: F.least,
        F.max: F.greatest,
    }
    results = (
        combiners[agg_fn](F.col(name), F.col("_carry")[name]).alias(name)
        for name, (agg_fn, _) in aggregates.items()
    )
    return local_df.join(F.broadcast(carry_df), group_keys, "left").select(
        *df.columns, *results
    )
