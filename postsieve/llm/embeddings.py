"""Find near-duplicate embeddings with an exact similarity join based on the pigeonhole principle over subspaces.

Unit vectors with a cosine of t or more lie within a squared distance of 2 - 2t. After a random rotation, which spreads
that distance evenly, the coordinates are split into small blocks. At least one block of a close pair stays within its
proportional share, so range joins on low-dimensional grids find every pair. Larger labels get finer grids, and skewed
cells are split into tiles. Only a row id and one block's quantized coordinates are shuffled to a cell.

Full vectors are then fetched for the union of the candidates, which are verified in double precision and counted in
the first block that finds them. A dense tile emits no candidate pairs; its vectors are joined back to it instead.

Vectors within half the allowed angle of one centre are all linked to each other. The links in such a clique are counted
directly and its members are compared only with outside vectors, avoiding quadratic cost on large duplicate clusters.
"""

from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postsieve.functions.chance import DEFAULT_SEED, is_sampled
from postsieve.llm.cliques import clique_edges
from postsieve.llm.groups import EDGE_SCHEMA, assign_components
from postsieve.llm.kernels.centres import Centres
from postsieve.llm.kernels.subspaces import (
    SubspaceCache,
    find_candidates,
    place,
    verify_pairs,
    verify_tile,
)
from postsieve.llm.staging import (
    find_skewed_groups,
    eager_shuffle_cleanup,
    write_to_staging,
    with_salt_count,
)
from postsieve.operators.joins import Lookup
from postsieve.sources.scratch import checkpoint, scratch_scope

_CELL_KEY = ("family", "block", "cell")
_PASSTHROUGH_COLUMNS = ("family", "length", "number", "clique")
# Target number of vectors collected to find clique centres. The sample is capped at twice this size.
_CENTRE_SAMPLE_SIZE = 2048


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.93,
    block_size: int = 16,
    tile_rows: int = 8192,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Link rows of (vec_id, embedding, label) that share a label and have a cosine similarity of at least `threshold`.

    The other arguments only affect performance. A task holds about twice `tile_rows` vectors. At 0.93, the false
    positive rate per block for unrelated vectors is 1 in 7 million with 16 coordinates, and 1 in 5,000 with 8.

    Returns one row per input row: vec_id, n_links (directly linked rows), component_id (the smallest vec_id in its
    connected component) and kept (whether vec_id equals component_id). A row has no links if its label is null, or its
    vector is null, empty, zero, or contains a null or non-finite value. Vectors of different lengths never link, and
    identical ones always do. Rows with a duplicate or null vec_id are treated as separate vectors. Other columns are
    ignored. Empty input produces empty output.
    """
    if not -1 <= threshold <= 1 or min(block_size, tile_rows) < 1:
        raise ValueError(
            "threshold must lie between -1 and 1, and block_size and tile_rows must be at least 1"
        )
    subspaces = SubspaceCache(block_size, threshold, seed)
    with scratch_scope(), eager_shuffle_cleanup(embeddings.sparkSession):
        rows = _assign_node_ids(embeddings)
        first_values = (F.first(name).alias(name) for name in ("family", "vector"))
        nodes = rows.filter(F.isnotnull("node")).groupBy("node")
        nodes = nodes.agg(
            F.count("*").alias("members"),
            F.min("vec_id").alias("first_id"),
            *first_values,
        )
        nodes = nodes.withColumns(
            {"inner_links": F.col("members") - 1, "length": F.size("vector")}
        )
        nodes = write_to_staging(
            nodes.withColumn("number", F.monotonically_increasing_id())
        )
        skewed_families = find_skewed_groups(nodes, "family", F.lit(1), tile_rows)
        nodes_with_cliques = _assign_cliques(
            nodes, skewed_families, threshold, tile_rows, seed
        )
        if nodes_with_cliques is None:
            edges = _compare(
                nodes.withColumn("clique", F.lit(None).cast("bigint")),
                skewed_families,
                subspaces,
                tile_rows,
            )
        else:
            cliques = Lookup.of(
                nodes_with_cliques.filter(F.isnotnull("clique")).select(
                    "node", "members", "clique"
                ),
                "node",
            )
            edges = _compare(
                nodes_with_cliques, skewed_families, subspaces, tile_rows
            ).unionByName(clique_edges(cliques))
        components = checkpoint(
            assign_components(rows.select("vec_id", "node"), "vec_id", nodes, edges)
        )
    return components.select(
        "vec_id",
        "n_links",
        "component_id",
        F.equal_null("vec_id", "component_id").alias("kept"),
    )


def _assign_node_ids(embeddings: DataFrame) -> DataFrame:
    """Return vec_id, vector, family (the blocking key) and node (shared by exact duplicates, null if invalid)."""
    is_float32 = (
        dict(embeddings.select("embedding").dtypes)["embedding"] == "array<float>"
    )
    vector = F.col("embedding").cast("array<float>" if is_float32 else "array<double>")
    is_finite = F.forall(
        vector, lambda value: value.isNotNull() & (F.abs(value) < float("inf"))
    )
    is_valid = (
        F.isnotnull("label") & is_finite & F.exists(vector, lambda value: value != 0)
    )
    family = F.concat_ws(":", F.size(vector), F.col("label").cast("string"))
    node = F.concat_ws(
        ":", *(F.hex(F.xxhash64(F.lit(salt), family, vector)) for salt in (0, 1))
    )
    key_columns = family.alias("family"), F.when(is_valid, node).alias("node")
    return embeddings.select(
        F.col("vec_id").cast("bigint"), vector.alias("vector"), *key_columns
    )


def _assign_cliques(
    nodes: DataFrame,
    skewed_families: Lookup,
    threshold: float,
    tile_rows: int,
    seed: int,
) -> DataFrame | None:
    """Add a `clique` column (null outside cliques), or return None if no clique would fill a tile.

    Centres are chosen from a sample of `skewed_families`. Clusters that the sample misses are compared in tiles as usual.
    """
    if not skewed_families.rows:
        return None
    fraction = min(
        _CENTRE_SAMPLE_SIZE
        / (tile_rows * skewed_families.table.agg(F.sum("parts")).first()[0]),
        1,
    )
    sample = skewed_families.attach(
        nodes.filter(is_sampled(F.col("node"), fraction, seed)), "inner"
    ).select("family", "vector")
    centres = Centres(
        sample.limit(2 * _CENTRE_SAMPLE_SIZE).toArrow(),
        threshold,
        least=max(tile_rows * fraction, 4),
    )
    if not centres.count:
        return None

    @F.arrow_udf("bigint")
    def find_clique(families: pa.Array, vectors: pa.Array) -> pa.Array:
        return centres.cliques(families, vectors)

    return write_to_staging(nodes.withColumn("clique", find_clique("family", "vector")))


def _compare(
    nodes: DataFrame, skewed_families: Lookup, subspaces: SubspaceCache, tile_rows: int
) -> DataFrame:
    """Return the edges between similar nodes, excluding pairs within the same clique."""
    nodes_with_depth = with_salt_count(nodes, skewed_families).select(
        *_PASSTHROUGH_COLUMNS, "vector", F.ceil(F.log2("parts")).alias("depth")
    )

    def assign_cells(*passthrough: str) -> DataFrame:
        schema = f"{nodes_with_depth.select(*passthrough).schema.toDDL()}, block bigint, cell bigint, is_home boolean, point binary"
        return nodes_with_depth.mapInArrow(
            partial(place, subspaces=subspaces, carried=passthrough), schema
        )

    if skewed_families.rows:
        tiles = _assign_tiles(
            assign_cells(*_PASSTHROUGH_COLUMNS),
            _find_skewed_cells(assign_cells("family", "clique"), tile_rows),
        )
    else:
        tiles = assign_cells(*_PASSTHROUGH_COLUMNS).withColumns(
            {"tile": F.lit(0), "is_left": F.col("is_home"), "is_right": F.lit(True)}
        )
    schema = (
        f"{tiles.drop('point', 'length').schema.toNullable().toDDL()}, other bigint"
    )
    candidates = tiles.groupBy(*_CELL_KEY, "tile").applyInArrow(
        lambda tile: find_candidates(tile, subspaces), schema
    )
    return _verify_candidates(write_to_staging(candidates), nodes, subspaces)


def _verify_candidates(
    candidates: DataFrame, nodes: DataFrame, subspaces: SubspaceCache
) -> DataFrame:
    """Verify the candidates and return their edges. The initial semi join drops vectors that have no candidates."""
    candidate_ids = candidates.select(
        F.explode(F.array("number", "other")).alias("number")
    ).distinct()
    vectors = nodes.select(
        "number", "length", F.struct("node", "members", "vector").alias("row")
    )
    vectors = write_to_staging(
        vectors.join(Lookup.of(candidate_ids, "number").join_side, "number", "semi")
    )

    pair_key = F.least("number", "other").alias("number"), F.greatest(
        "number", "other"
    ).alias("later")
    pairs = (
        candidates.filter(F.isnotnull("other"))
        .groupBy(*pair_key)
        .agg(F.min("block").alias("block"))
    )
    pairs = pairs.join(vectors, "number").select(
        F.col("later").alias("number"), "block", F.col("row").alias("one")
    )
    pairs = pairs.join(vectors.withColumnRenamed("row", "other"), "number")
    dense_rows = candidates.filter(F.isnull("other")).join(
        vectors.select("number", "row.*"), "number"
    )
    dense_edges = dense_rows.groupBy(*_CELL_KEY, "tile").applyInArrow(
        lambda tile: verify_tile(tile, subspaces), EDGE_SCHEMA
    )
    return pairs.mapInArrow(
        partial(verify_pairs, subspaces=subspaces), EDGE_SCHEMA
    ).union(dense_edges)


def _find_skewed_cells(cell_assignments: DataFrame, tile_rows: int) -> Lookup:
    """Return the cells that exceed one tile, each with its `core` (its largest clique) and its partition counts.

    A cell compares the vectors located in it (left) with all vectors assigned to it, including replicas (right). On
    each side, vectors outside the core are split into outer partitions, and those in the core into inner partitions.
    """
    counts = cell_assignments.groupBy(*_CELL_KEY, "clique").agg(
        F.count_if("is_home").alias("lefts"), F.count("*").alias("rights")
    )
    core = F.max(
        F.when(F.isnotnull("clique"), F.struct("rights", "lefts", "clique"))
    ).alias("core")
    cells = counts.groupBy(*_CELL_KEY).agg(
        F.sum("lefts").alias("lefts"), F.sum("rights").alias("rights"), core
    )
    partition_counts = []
    for side in ("lefts", "rights"):
        core_size = F.zeroifnull(F.col("core")[side])
        partition_counts.append(
            F.ceil((F.col(side) - core_size) / tile_rows).alias(f"outer_{side}")
        )
        partition_counts.append(F.ceil(core_size / tile_rows).alias(f"inner_{side}"))
    skewed_cells = cells.filter(F.col("rights") > tile_rows)
    return Lookup.of(
        skewed_cells.select(
            *_CELL_KEY, *partition_counts, F.col("core.clique").alias("core")
        ),
        *_CELL_KEY,
    )


def _assign_tiles(cell_assignments: DataFrame, skewed_cells: Lookup) -> DataFrame:
    """Assign a tile to each (left, right) partition pair, skipping inner-inner pairs, whose links are already known."""
    with_counts = skewed_cells.attach(cell_assignments).fillna(
        {"outer_lefts": 1, "outer_rights": 1, "inner_lefts": 0, "inner_rights": 0}
    )
    in_core = F.coalesce(F.col("clique") == F.col("core"), F.lit(False))

    def get_partition_id(side: str) -> Column:
        n_outer = F.col(f"outer_{side}")
        n_inner = F.col(f"inner_{side}")
        n_partitions = F.greatest(F.when(in_core, n_inner).otherwise(n_outer), F.lit(1))
        return F.when(in_core, n_outer).otherwise(0) + F.pmod(
            F.xxhash64("number"), n_partitions
        )

    def get_partitions_to_compare(side: str) -> Column:
        n_partitions = F.col(f"outer_{side}") + F.when(in_core, 0).otherwise(
            F.col(f"inner_{side}")
        )
        return F.slice(F.sequence(F.lit(0), n_partitions), 1, n_partitions.cast("int"))

    left_id = get_partition_id("lefts")
    right_id = get_partition_id("rights")
    n_right = F.col("outer_rights") + F.col("inner_rights")
    right_tiles = F.transform(
        get_partitions_to_compare("lefts"),
        lambda partition_id: partition_id * n_right + right_id,
    )
    left_tiles = F.transform(
        get_partitions_to_compare("rights"),
        lambda partition_id: left_id * n_right + partition_id,
    )
    tiles = F.when(F.col("is_home"), F.array_union(left_tiles, right_tiles)).otherwise(
        right_tiles
    )
    tile_column = F.col("tile") % n_right
    side_flags = {
        "is_left": F.col("is_home")
        & (F.col("tile") - tile_column == left_id * n_right),
        "is_right": tile_column == right_id,
    }
    exploded = with_counts.withColumn("tile", F.explode(tiles)).withColumns(side_flags)
    return exploded.select(*cell_assignments.columns, "tile", *side_flags)
