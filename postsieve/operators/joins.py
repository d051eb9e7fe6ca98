"""Skew-tolerant joins against lookup tables, with broadcast decisions based on measured table size."""

from dataclasses import dataclass, field, replace
from functools import cached_property

from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from postsieve.sources.scratch import checkpoint, checkpoint_with_aggregates, spill

BROADCAST_LIMIT_SETTING = "spark.postsieve.maxBroadcastBytes"
MAX_HOT_KEYS = 200_000
_KEY_SAMPLE_SIZE = 5_000_000


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum size in bytes of a table that may be broadcast."""
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(64 << 20)))


@dataclass(frozen=True, eq=False)
class Lookup:
    """A materialised lookup table with one row per key. `size_bytes` is a conservative upper estimate of its size."""

    table: DataFrame
    keys: tuple[str, ...]
    rows: int
    size_bytes: int
    totals: dict = field(default_factory=dict)

    @classmethod
    def of(cls, table: DataFrame, *keys: str, **aggregates: Column) -> "Lookup":
        """Checkpoint `table`, computing its size and any additional `aggregates` in the same pass."""
        size = F.expr(f"sum({_row_size_sql(table.schema)})")
        table, metrics = checkpoint_with_aggregates(
            table, _rows=F.count("*"), _bytes=size, **aggregates
        )
        return cls(
            table,
            keys,
            metrics["_rows"],
            metrics["_bytes"] or 0,
            {name: metrics[name] for name in aggregates},
        )

    @property
    def is_small(self) -> bool:
        return self.size_bytes <= get_broadcast_limit(self.table.sparkSession)

    @property
    def join_side(self) -> DataFrame:
        """The table with a broadcast or sort-merge hint, for joins whose keys are not skewed."""
        if not self.is_small:
            return self.table.hint("merge")
        # Coalesce first: a small table may still have as many partitions as the shuffle that produced it.
        return F.broadcast(
            self.table.coalesce(self.table.sparkSession.sparkContext.defaultParallelism)
        )

    @cached_property
    def broadcast_columns(self) -> Broadcast:
        """A broadcast variable mapping column names to Arrow arrays, for use inside tasks."""
        if not self.is_small:
            raise ValueError(
                f"a table of {self.size_bytes} bytes is too large to broadcast"
            )
        arrow_table = self.table.toArrow()
        columns = {
            name: arrow_table[name].combine_chunks()
            for name in arrow_table.column_names
        }
        return self.table.sparkSession.sparkContext.broadcast(columns)

    def select(self, *columns: Column | str) -> "Lookup":
        """Project to the keys plus `columns`, which must be existing columns or numeric expressions over them."""
        table = self.table.select(*self.keys, *columns)
        added_columns = len(self.keys) + len(columns) - len(self.table.columns)
        return replace(
            self,
            table=table,
            size_bytes=self.size_bytes + 8 * self.rows * added_columns,
        )

    def attach(
        self, df: DataFrame, how: str = "left", demand: Column | None = None
    ) -> DataFrame:
        """Join the table onto `df` ('left' or 'inner'), tolerating skewed and null join keys.

        For a large table, only the entries for hot keys are broadcast. Rows with those keys, the
        majority when joining on words, avoid the shuffle; only the long tail is shuffled.
        If the table has each key's frequency in `df`, pass that expression as `demand`: `df` is then read
        twice without being materialised. Otherwise it is spilled and sampled to find the hot keys.
        """
        keys = list(self.keys)
        if self.is_small:
            return df.join(self.join_side, keys, how)
        if df.select(*keys).dtypes != self.table.select(*keys).dtypes:
            raise TypeError(
                f"the keys {keys} must have the same types on both sides to hash alike"
            )
        if demand is None:
            df = spill(df)
            # Sampling only affects which join strategy a key uses. Every row is joined either way.
            sample = df.select(self._key_hash).sample(
                min(_KEY_SAMPLE_SIZE / max(df.count(), 1), 1.0), seed=0
            )
            key_counts = sample.groupBy("_hash").count()
        else:
            key_counts = self.table.select(self._key_hash, demand.alias("count"))
        hot_keys = F.broadcast(self._hot_keys(key_counts))
        is_hot = F.xxhash64(*keys) == F.col("_hash")
        hot_joined = df.join(hot_keys, is_hot, "semi").join(
            F.broadcast(self.table.join(hot_keys, is_hot, "semi")), keys, how
        )
        return hot_joined.unionByName(
            df.join(hot_keys, is_hot, "anti").join(self.join_side, keys, how)
        )

    def pick_from(self, df: DataFrame) -> DataFrame:
        """Inner join the table with `df`, deduplicating to one arbitrary row per join key."""
        keys = list(self.keys)
        if self.is_small:
            return df.join(self.join_side, keys).dropDuplicates(keys)
        return df.dropDuplicates(keys).join(self.join_side, keys)

    @property
    def _key_hash(self) -> Column:
        return F.xxhash64(*self.keys).alias("_hash")

    def _hot_keys(self, key_counts: DataFrame) -> DataFrame:
        """Return the hashes of the most frequent keys whose entries together fit within the broadcast limit."""
        frequency_order = F.desc("count"), "_hash"
        top_keys = checkpoint(key_counts.orderBy(*frequency_order).limit(MAX_HOT_KEYS))
        row_sizes = self.table.select(
            self._key_hash, F.expr(_row_size_sql(self.table.schema)).alias("bytes")
        )
        key_sizes = (
            row_sizes.join(F.broadcast(top_keys), "_hash")
            .groupBy("_hash")
            .agg(F.sum("bytes").alias("bytes"))
        )
        cumulative_bytes = F.sum(F.zeroifnull("bytes")).over(
            Window.orderBy(*frequency_order)
        )
        ranked = top_keys.join(key_sizes, "_hash", "left").withColumn(
            "spent", cumulative_bytes
        )
        return checkpoint(
            ranked.filter(
                F.col("spent") <= get_broadcast_limit(key_counts.sparkSession)
            ).select("_hash")
        )


def _row_size_sql(schema: StructType, prefix: str = "") -> str:
    """Build a SQL expression for an upper bound on a row's in-memory size in bytes."""
    parts = [f"{16 + 8 * len(schema)}L"]
    for column in schema:
        name = f"{prefix}`{column.name}`"
        if isinstance(column.dataType, StructType):
            parts.append(_row_size_sql(column.dataType, f"{name}."))
        elif isinstance(column.dataType, StringType | BinaryType):
            parts.append(f"coalesce(octet_length({name}) + 8, 0)")
        elif isinstance(column.dataType, ArrayType | MapType):
            raise TypeError(
                f"a lookup table holds scalars and structs only, not {column}"
            )
    return " + ".join(parts)
