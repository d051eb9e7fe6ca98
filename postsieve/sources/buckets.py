"""A keyed store table partitioned by Spark bucket, so that joins and upserts do not shuffle the stored data.

Spark only reads bucketing metadata from its catalog. The store's commit remains the source of truth for the table; the
relevant folders are registered in the catalog as an external table for the duration of each read or write.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postsieve.operators.joins import Lookup
from postsieve.sources.folders import qualify_path
from postsieve.sources.scratch import (
    checkpoint_with_aggregates,
    create_scratch_folder,
    scratch_scope,
)
from postsieve.sources.store import Store

FIRST_BUCKETS = 16
ROWS_PER_BUCKET = 250_000


@dataclass(frozen=True)
class BucketedTable:
    """A bucketed table `name` with a unique, non-null `key` column and a non-null `value` column.

    The bucket count doubles whenever the average bucket exceeds `ROWS_PER_BUCKET`, which rewrites the table once.
    """

    store: Store
    name: str
    key: str
    value: str

    @property
    def buckets(self) -> int:
        return self._layout["buckets"]

    @property
    def bucket(self) -> Column:
        """The bucket ID of a row, which is also its Spark partition ID after `aligned`."""
        return F.pmod(F.hash(self.key), F.lit(self.buckets)).cast("string")

    def aligned(self, rows: DataFrame) -> DataFrame:
        """Repartition `rows` to match the table's bucketing, so that a join does not shuffle the table."""
        return rows.repartition(self.buckets, self.key).hint("merge")

    @contextmanager
    def opened(self, buckets: Sequence[str], schema: StructType) -> Iterator[DataFrame]:
        """Yield a DataFrame of `buckets`, valid only inside the `with` block. Other buckets are not accessed."""
        stored_buckets = sorted(
            set(buckets).intersection(self.store.partitions(self.name))
        )
        with self._catalog_entry() as table:
            self.store.spark.sql(
                f"CREATE TABLE {table} ({schema.toNullable().toDDL()}, part string) USING parquet PARTITIONED BY (part)"
                f" CLUSTERED BY ({self.key}) SORTED BY ({self.key}) INTO {self.buckets} BUCKETS"
                f" LOCATION {_quote_sql_string(create_scratch_folder(self.store.spark, 'buckets'))}"
            )
            partition_specs = (
                f"PARTITION (part = '{part}') LOCATION {self._folder_of(part)}"
                for part in stored_buckets
            )
            if stored_buckets:
                self.store.spark.sql(
                    f"ALTER TABLE {table} ADD {' '.join(partition_specs)}"
                )
            yield self.store.spark.table(table).drop("part")

    @scratch_scope()
    def fetch(self, rows: DataFrame) -> Lookup:
        """Look up the keys in `rows`, which may be skewed. Only matching buckets are read, and none is shuffled."""
        if not self._exists:
            raise FileNotFoundError(
                f"no bucketed table '{self.name}' in {self.store.path}"
            )
        keys = rows.select(self.key).dropna().distinct()
        keys, aggregates = checkpoint_with_aggregates(
            keys, buckets=F.collect_set(self.bucket)
        )
        with self.opened(
            aggregates["buckets"], self.store.read(self.name, []).schema
        ) as stored:
            return Lookup.of(self.aligned(keys).join(stored, self.key), self.key)

    @scratch_scope()
    def upsert(self, updates: DataFrame, changelog_table: str) -> None:
        """Stage an upsert of `updates` (one row per key), reading only matching buckets and writing only changed ones.

        `changelog_table` is overwritten with the updates and each key's previous value, if any, in column `before`.
        """
        if self.name in self.store and not self._exists:
            raise ValueError(
                f"{self.store.path} already has a table '{self.name}' without buckets"
            )
        updates, aggregates = checkpoint_with_aggregates(
            updates.select(self.key, self.value), buckets=F.collect_set(self.bucket)
        )
        old_value = F.col("before")
        observation = Observation()
        is_changed = ~old_value.eqNullSafe(F.col(self.value))
        changed_buckets = F.collect_set(F.when(is_changed, self.bucket))
        metrics = changed_buckets.alias("buckets"), F.count_if(
            old_value.isNull()
        ).alias("new")
        with self.opened(aggregates["buckets"], updates.schema) as stored:
            compared = self.aligned(updates).join(
                stored.withColumnRenamed(self.value, "before"), self.key, "left"
            )
            changes = (
                self.store.put(changelog_table, compared.observe(observation, *metrics))
                .filter(is_changed)
                .drop("before")
            )

        if observation.get["buckets"] or self.name not in self.store:
            with self.opened(observation.get["buckets"], updates.schema) as stored:
                joined = self.aligned(changes).join(
                    stored.withColumnRenamed(self.value, "before"), self.key, "full"
                )
                merged = joined.select(
                    self.key, F.coalesce(self.value, old_value).alias(self.value)
                )
                self._write(observation.get["buckets"], merged)
        self._layout["rows"] += observation.get["new"]
        if self._is_overfull:
            self._split_buckets()

    @property
    def _exists(self) -> bool:
        return self.name in self.store and f"{self.name}_layout" in self.store.facts

    @property
    def _layout(self) -> dict:
        return self.store.facts.setdefault(
            f"{self.name}_layout", {"buckets": FIRST_BUCKETS, "rows": 0}
        )

    @property
    def _is_overfull(self) -> bool:
        return self._layout["rows"] > self.buckets * ROWS_PER_BUCKET

    def _split_buckets(self) -> None:
        rows = self.store.read(self.name)
        old_buckets = self.store.partitions(self.name)
        while self._is_overfull:
            self._layout["buckets"] *= 2
        self._write(
            rows.agg(F.collect_set(self.bucket)).first()[0],
            rows.repartition(self.buckets, self.key),
            old_buckets,
        )

    def _write(
        self,
        buckets: Sequence[str],
        rows: DataFrame,
        buckets_to_drop: Sequence[str] = (),
    ) -> None:
        """Overwrite `buckets` with `rows`, which must be partitioned by bucket and have at least one row for each."""
        location = self.store.reserve_partitions(
            self.name, buckets, rows.schema, buckets_to_drop
        )
        writer = (
            rows.withColumn("part", self.bucket)
            .write.partitionBy("part")
            .bucketBy(self.buckets, self.key)
        )
        with self._catalog_entry() as table:
            writer.sortBy(self.key).saveAsTable(
                table, "parquet", path=qualify_path(self.store.spark, location)
            )

    def _folder_of(self, bucket: str) -> str:
        (location,) = self.store.locations(self.name, [bucket])
        return _quote_sql_string(qualify_path(self.store.spark, location))

    @contextmanager
    def _catalog_entry(self) -> Iterator[str]:
        """Yield a unique name for an external table and drop the table on exit, which does not delete its files."""
        table = f"postsieve_{uuid4().hex}"
        try:
            yield table
        finally:
            self.store.spark.sql(f"DROP TABLE IF EXISTS {table}")


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
