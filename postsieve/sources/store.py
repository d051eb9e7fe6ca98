"""A job's versioned output folder, holding named results that are committed atomically.

Every write goes to a new subfolder. A numbered commit file then lists the subfolders that make up
each result, so a job that fails midway leaves the previous results intact. Nothing is
overwritten or deleted; subfolders that `Store.locations` no longer lists can be expired.
A store supports only one writer at a time.
"""

import json
import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postsieve.session import concurrent_output_writers
from postsieve.sources import folders
from postsieve.sources.scratch import checkpoint_with_aggregates

log = logging.getLogger(__name__)

# Tiered compaction: this many folders at one level are merged into a single folder at the next level.
FOLDERS_PER_MERGE = 16
_UNPARTITIONED = ""

CombineFn = Callable[[DataFrame], DataFrame]


class Store:
    """The results at `path` as of the latest commit, plus this object's uncommitted changes.

    `facts` is a small JSON-serialisable metadata dict that is committed along with the tables.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.version = self._latest_version()
        self._load(self.version)

    def __contains__(self, name: str) -> bool:
        return name in self._folders

    def partitions(self, name: str) -> list[str]:
        return sorted(self._folders.get(name, {}))

    def locations(
        self, name: str, partitions: Iterable[str] | None = None
    ) -> list[str]:
        """Return the folders that hold a result, optionally restricted to the given partitions."""
        if name not in self:
            raise FileNotFoundError(f"no committed result '{name}' in {self.path}")
        by_partition = self._folders[name]
        selected = by_partition if partitions is None else sorted(set(partitions))
        return [
            f"{self.path}/{folder}"
            for partition in selected
            for folder in by_partition.get(partition, [])
        ]

    def read(self, name: str, partitions: Iterable[str] | None = None) -> DataFrame:
        return self.read_folders(name, self.locations(name, partitions))

    def read_folders(self, name: str, locations: Sequence[str]) -> DataFrame:
        """Read a table's rows from the given folders, even if those folders have since been compacted."""
        schema = StructType.fromJson(self._schemas[name])
        if not locations:
            return (
                self.spark.range(0)
                .select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in schema))
                .limit(0)
            )
        return self.spark.read.schema(schema).parquet(*locations)

    def put(self, name: str, rows: DataFrame) -> DataFrame:
        """Replace a table and return a DataFrame that reads the written data."""
        rows.write.parquet(self.reserve(name))
        self._schemas[name] = rows.schema.jsonValue()
        return self.read(name)

    def reserve(self, name: str) -> str:
        """Point a result at a new location and return it. The caller writes the data there in any format."""
        self._folders[name] = {_UNPARTITIONED: {self._new_folder(name): 0}}
        (location,) = self.locations(name)
        log.info("writing %s to %s", name, location)
        return location

    def reserve_partitions(
        self,
        name: str,
        to_write: Iterable[str],
        schema: StructType,
        to_drop: Iterable[str],
    ) -> str:
        """Like `reserve`, for individual partitions. The caller writes each of `to_write` to `part=<partition>`."""
        folder, to_drop = self._new_folder(name), set(to_drop)
        retained = {
            part: part_folders
            for part, part_folders in self._folders.get(name, {}).items()
            if part not in to_drop
        }
        self._folders[name] = retained | {
            part: {f"{folder}/part={part}": 0} for part in to_write
        }
        self._schemas[name] = schema.jsonValue()
        return f"{self.path}/{folder}"

    def append(
        self,
        name: str,
        rows: DataFrame,
        partition: Column | None = None,
        combine: CombineFn | None = None,
    ) -> None:
        """Append rows to a table, optionally partitioned by `partition` (such as a day) for selective reads.

        If the rows are mergeable deltas, `combine` merges them whenever appended folders are compacted.
        """
        if partition is None:
            written = {_UNPARTITIONED: self._new_folder(name)}
            rows.write.parquet(f"{self.path}/{written[_UNPARTITIONED]}")
        else:
            partitioned = rows.withColumn("part", partition.cast("string")).hint(
                "rebalance", "part"
            )
            written = self._write_divided(name, partitioned, "part")
        self._add_folders(name, rows.schema, written, combine)

    def append_to_each(
        self, parent_folder: str, rows: DataFrame, tables: Mapping[str, Sequence[str]]
    ) -> dict[str, list[str]]:
        """Append each row to the table named in its `table` column, in one pass and without a shuffle.

        `tables` maps each table name to its columns. All files are written under `parent_folder`. Returns the folders
        added to each table.
        """
        with concurrent_output_writers(self.spark, len(tables)):
            written = self._write_divided(parent_folder, rows, "table")
        for name, columns in tables.items():
            table_folders = {_UNPARTITIONED: written[name]} if name in written else {}
            self._add_folders(name, rows.select(*columns).schema, table_folders)
        return {
            name: [f"{self.path}/{written[name]}"] if name in written else []
            for name in tables
        }

    def replace_partitions(
        self, name: str, partitions: Iterable[str], rows: DataFrame, partition: Column
    ) -> None:
        """Replace the given partitions with `rows` and leave the others untouched."""
        for part in partitions:
            self._folders.get(name, {}).pop(part, None)
        self.append(name, rows, partition)

    def merge(
        self, name: str, changes: DataFrame, partition: Column, combine: CombineFn
    ) -> None:
        """Upsert `changes`, one row per key, rewriting only the affected partitions.

        `combine` receives the union of the stored and changed rows and returns one row per key.
        """
        if not self.partitions(name):
            self.append(name, changes, partition)
            return
        changes, aggregates = checkpoint_with_aggregates(
            changes, parts=F.collect_set(partition.cast("string"))
        )
        merged = combine(self.read(name, aggregates["parts"]).unionByName(changes))
        self.replace_partitions(name, aggregates["parts"], merged, partition)

    def restore(self, version: int) -> None:
        """Stage a rollback of all results and `facts` to an earlier commit. No data is copied."""
        if not 1 <= version <= self.version:
            raise ValueError(
                f"{self.path} has no commit {version}; its latest is {self.version}"
            )
        self._load(version)

    def commit(self, **facts) -> None:
        """Atomically publish all changes since the last commit."""
        self.facts.update(facts)
        state = {
            "facts": self.facts,
            "folders": self._folders,
            "schemas": self._schemas,
        }
        folders.write_text_atomically(
            self.spark, self._commit_file(self.version + 1), json.dumps(state)
        )
        self.version += 1

    def _load(self, version: int) -> None:
        state = (
            json.loads(folders.read_text(self.spark, self._commit_file(version)))
            if version
            else {}
        )
        self.facts: dict = state.get("facts", {})
        self._schemas: dict[str, dict] = state.get("schemas", {})
        # Result name -> partition -> folder -> compaction level (how many times its rows have been merged).
        self._folders: dict[str, dict[str, dict[str, int]]] = state.get("folders", {})

    def _write_divided(
        self, name: str, rows: DataFrame, partition_col: str
    ) -> dict[str, str]:
        """Write `rows` partitioned by `partition_col` and return the subfolder for each partition value."""
        folder = self._new_folder(name)
        observation = Observation()
        observed = rows.observe(
            observation, F.collect_set(partition_col).alias("values")
        )
        observed.write.partitionBy(partition_col).parquet(f"{self.path}/{folder}")
        return {
            value: f"{folder}/{partition_col}={value}"
            for value in observation.get["values"]
        }

    def _add_folders(
        self,
        name: str,
        schema: StructType,
        by_partition: Mapping[str, str],
        combine: CombineFn | None = None,
    ) -> None:
        self._schemas[name] = schema.jsonValue()
        partitions = self._folders.setdefault(name, {})
        for part, folder in by_partition.items():
            partitions.setdefault(part, {})[folder] = 0
            self._compact(name, schema, partitions[part], combine)

    def _compact(
        self,
        name: str,
        schema: StructType,
        merges: dict[str, int],
        combine: CombineFn | None,
    ) -> None:
        level = 0
        while (
            len(
                level_folders := [
                    folder for folder in merges if merges[folder] == level
                ]
            )
            >= FOLDERS_PER_MERGE
        ):
            rows = self.spark.read.schema(schema).parquet(
                *(f"{self.path}/{folder}" for folder in level_folders)
            )
            compacted_folder, level = self._new_folder(name), level + 1
            (combine(rows) if combine else rows.hint("rebalance")).write.parquet(
                f"{self.path}/{compacted_folder}"
            )
            merges[compacted_folder] = level
            for folder in level_folders:
                del merges[folder]

    def _new_folder(self, name: str) -> str:
        return f"{name}/v{self.version + 1:06d}-{uuid4().hex[:8]}"

    def _commit_file(self, version: int) -> str:
        return f"{self.path}/_commits/{version:09d}.json"

    def _latest_version(self) -> int:
        """Find the latest commit by exponential search. Versions have no gaps, so no folder listing is needed."""
        version, stride = 0, 1
        while stride:
            if folders.exists(self.spark, self._commit_file(version + stride)):
                version, stride = version + stride, stride * 2
            else:
                stride //= 2
        return version
