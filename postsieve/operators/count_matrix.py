"""The document-term count matrix, for iterative training algorithms that scan it many times."""

import math
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postsieve.kernels.blocks import (
    BLOCK_FIELDS,
    TOTALS_BLOCK_ID,
    add_sums,
    add_tiles,
    pack,
    pack_with_terms,
    residual_sums,
    tile_sums,
)
from postsieve.operators.features import Vocabulary
from postsieve.operators.term_vectors import TableVector, TermBlocks, TermVector
from postsieve.session import fixed_partitioning, session_setting
from postsieve.sources.scratch import checkpoint_with_aggregates, scratch_scope, spill

# Maximum number of partial sums merged by one task.
FAN_IN = 32
# Below this many packed bytes, task launch overhead exceeds the processing time.
LEAST_TASK_BYTES = 8 << 20
TERMS_PER_BLOCK = 1 << 16
# Each part of a multi-part mail block counts separately.
MAIL_BLOCKS_PER_TASK = 16
_BLOCK_SCHEMA = ", ".join(f"{name} binary" for name in BLOCK_FIELDS)
_TILE_SUMS_SCHEMA = "term_block bigint, places binary, sums binary"


class ResidualSums(NamedTuple):
    """Sums over emails, one entry per model. An email's residual is sigmoid(bias + weights . counts) - label."""

    times_counts: Sequence[TermVector]
    residuals: Sequence[float]
    log_losses: Sequence[float]


def build_count_matrix(
    bags: DataFrame, vocabulary: Vocabulary
) -> AbstractContextManager["PackedCounts | TiledCounts"]:
    """Return a context manager for the count matrix of `bags`, which needs a `label` column and may have a `fold`."""
    rows = bags.select(
        "bag",
        "label",
        F.col("fold") if "fold" in bags.columns else F.lit(0).alias("fold"),
    )
    return (
        PackedCounts(rows, vocabulary)
        if vocabulary.terms.is_small
        else TiledCounts.of(rows, vocabulary)
    )


class PackedCounts:
    """A count matrix packed once and cached on the executors, for weights small enough to broadcast.

    A pass does not shuffle email data: each task returns one dense vector per model, and a tree aggregation
    sums them so that only the final result is collected. Lost partitions are recomputed from the bags.
    """

    def __init__(self, rows: DataFrame, vocabulary: Vocabulary):
        term_ids = vocabulary.terms.select("term_id").broadcast_columns
        self._blocks = rows.mapInArrow(
            partial(pack, vocabulary=term_ids), _BLOCK_SCHEMA
        )

    def __enter__(self) -> "PackedCounts":
        _cache_blocks(self._blocks)
        size_bytes = (
            self._blocks.agg(F.sum(sum(map(F.octet_length, BLOCK_FIELDS)))).first()[0]
            or 0
        )
        self._partitions = max(
            min(
                self._blocks.rdd.getNumPartitions(),
                math.ceil(size_bytes / LEAST_TASK_BYTES),
            ),
            1,
        )
        return self

    def __exit__(self, *exc_info) -> None:
        self._blocks.unpersist()

    def residual_sums(
        self,
        weights: Sequence[np.ndarray],
        biases: Sequence[float],
        held_out: Sequence[Sequence[int]],
    ) -> ResidualSums:
        """Compute residual sums for all models in one pass, excluding each model's held-out folds."""
        spark = self._blocks.sparkSession
        total = np.zeros((len(weights), len(weights[0]) + 2))
        broadcast_weights = spark.sparkContext.broadcast(np.array(weights))
        kernel = partial(
            residual_sums, weights=broadcast_weights, biases=biases, held_out=held_out
        )
        sums = self._blocks.coalesce(self._partitions).mapInArrow(kernel, "sums binary")
        num_partitions = self._partitions
        while num_partitions > 1:
            num_partitions = math.ceil(num_partitions / FAN_IN)
            # Sum in a fixed order so that floating-point rounding is reproducible across runs.
            partial_sums = sums.withColumn("part", F.spark_partition_id()).repartition(
                num_partitions, "part"
            )
            sums = partial_sums.sortWithinPartitions("part").mapInArrow(
                add_sums, "sums binary"
            )
        for (buffer,) in sums.collect():
            total += np.frombuffer(buffer).reshape(total.shape)
        broadcast_weights.destroy()
        return ResidualSums(total[:, :-2], total[:, -2], total[:, -1])


@dataclass(frozen=True)
class TiledCounts:
    """A count matrix tiled by mail block and term block, for weights stored in a distributed table.

    Only the distinct terms of each mail block are joined to the vocabulary, and only once. Two DataFrames then stay
    cached with fixed partitioning: `blocks`, the tiles grouped by mail block, and `routes`, a routing table of the terms
    each tile uses, partitioned by term block. In each pass, a mail block receives only the weights of its own terms and
    returns one partial sum per term, both as one row per tile. Lost partitions are reloaded from storage.
    """

    blocks: DataFrame
    routes: DataFrame
    partitions: int

    @classmethod
    @contextmanager
    def of(cls, rows: DataFrame, vocabulary: Vocabulary) -> Iterator["TiledCounts"]:
        with scratch_scope():
            term_type = dict(vocabulary.terms.table.dtypes)["term"]
            packed = rows.mapInArrow(
                pack_with_terms,
                f"{_BLOCK_SCHEMA}, part long, first_id long, terms array<{term_type}>",
            )
            packed = spill(
                packed.withColumn(
                    "mail_block", F.monotonically_increasing_id() - F.col("part")
                )
            )
            parallelism = rows.sparkSession.sparkContext.defaultParallelism
            num_partitions = max(
                math.ceil(packed.count() / MAIL_BLOCKS_PER_TASK), parallelism
            )
            tiles = spill(_build_tiles(packed, vocabulary))
            blocks = _with_tiles(packed, tiles, num_partitions).sortWithinPartitions(
                "mail_block"
            )
            routes = (
                tiles.drop("own_ids")
                .repartition(num_partitions, "term_block")
                .sortWithinPartitions("term_block")
            )
            cached_dfs = [_cache_blocks(blocks), _cache_blocks(routes)]
            try:
                # Spark only uses a cached DataFrame's partitioning once the cache is materialized.
                for df in cached_dfs:
                    df.count()
                yield cls(*cached_dfs, num_partitions)
            finally:
                for df in cached_dfs:
                    df.unpersist()

    def residual_sums(
        self,
        weights: Sequence[TableVector],
        biases: Sequence[float],
        held_out: Sequence[Sequence[int]],
    ) -> ResidualSums:
        """Compute residual sums for all models in one pass, excluding each model's held-out folds."""
        models = {f"model_{index}": vector for index, vector in enumerate(weights)}
        kernel_args = {"models": list(models), "terms_per_block": TERMS_PER_BLOCK}
        schema = ", ".join(
            ["term_block bigint", *(f"{name} array<double>" for name in models)]
        )
        kernel = partial(tile_sums, biases=biases, held_out=held_out, **kernel_args)
        sums = (
            self.with_weights(**models)
            .mapInArrow(kernel, _TILE_SUMS_SCHEMA)
            .repartition(self.partitions, "term_block")
        )
        sums = sums.sortWithinPartitions("term_block").mapInArrow(
            partial(add_tiles, **kernel_args), schema
        )

        is_totals = F.col("term_block") == TOTALS_BLOCK_ID
        aggregates = {
            metric: F.array(
                *(
                    F.zeroifnull(F.sum(F.when(is_totals, F.get(name, index))))
                    for name in models
                )
            )
            for index, metric in enumerate(("residuals", "losses"))
        }
        with fixed_partitioning(sums.sparkSession):
            sums, totals = checkpoint_with_aggregates(
                sums.repartition(self.partitions, "term_block"), **aggregates
            )
        weighted_counts = weights[0].table.extend(self.layout, sums.filter(~is_totals))
        return ResidualSums(weighted_counts, totals["residuals"], totals["losses"])

    @property
    def layout(self) -> TermBlocks:
        return TermBlocks(TERMS_PER_BLOCK, self.partitions)

    def with_weights(self, **models: TableVector) -> DataFrame:
        """Add one array per model to each block, holding the weights of its terms in order. Blocks are not shuffled."""

        def collect_sorted_by(key: str) -> list[Column]:
            rows = F.sort_array(F.collect_list(F.struct(key, *models)))
            return [rows[name].alias(name) for name in models]

        def gather_weights(name: str) -> Column:
            return F.transform("places", lambda offset: F.col(name)[offset]).alias(name)

        weights = next(iter(models.values())).table.in_blocks(self.layout, **models)
        by_tile = self.routes.join(weights.hint("merge"), "term_block")
        by_tile = by_tile.select(
            "mail_block", "term_block", *map(gather_weights, models)
        )
        by_block = (
            by_tile.repartition(self.partitions, "mail_block")
            .groupBy("mail_block")
            .agg(*collect_sorted_by("term_block"))
        )
        joined = self.blocks.join(by_block.hint("merge"), "mail_block", "left")
        return joined.withColumns(
            {name: F.coalesce(F.flatten(name), F.array()) for name in models}
        )


def _build_tiles(blocks: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return one row per (mail_block, term_block) tile, listing the vocabulary terms it uses.

    `places` holds their ascending offsets in the term block, and `own_ids` their local IDs in the mail block.
    """
    block_terms = blocks.select(
        "mail_block", "first_id", F.posexplode("terms").alias("offset", "term")
    )
    block_terms = block_terms.select(
        "mail_block",
        "term",
        (F.col("first_id") + F.col("offset")).cast("int").alias("own_id"),
    )
    block_terms = block_terms.join(vocabulary.terms.select("term_id").join_side, "term")
    term_offset = (F.col("term_id") % TERMS_PER_BLOCK).cast("int").alias("place")
    terms = F.sort_array(F.collect_list(F.struct(term_offset, "own_id")))
    tiles = block_terms.groupBy(
        "mail_block", F.expr(f"term_id div {TERMS_PER_BLOCK}").alias("term_block")
    )
    return tiles.agg(terms["place"].alias("places"), terms["own_id"].alias("own_ids"))


def _with_tiles(blocks: DataFrame, tiles: DataFrame, num_partitions: int) -> DataFrame:
    """Repartition the blocks by mail_block and add each block's sorted `tiles` array."""
    sorted_tiles = F.sort_array(
        F.collect_list(F.struct("term_block", "places", "own_ids"))
    ).alias("tiles")
    tiles = (
        tiles.repartition(num_partitions, "mail_block")
        .groupBy("mail_block")
        .agg(sorted_tiles)
    )
    blocks = blocks.select("mail_block", *BLOCK_FIELDS).repartition(
        num_partitions, "mail_block"
    )
    joined = blocks.join(tiles.hint("shuffle_hash"), "mail_block", "left")
    return joined.withColumn("tiles", F.coalesce("tiles", F.array()))


def _cache_blocks(blocks: DataFrame) -> DataFrame:
    """Cache `blocks` with a columnar batch size of 1, since each row already holds thousands of values."""
    with session_setting(
        blocks.sparkSession, "spark.sql.inMemoryColumnarStorage.batchSize", 1
    ):
        return blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)
