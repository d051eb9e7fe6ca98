"""Exact Jaccard similarity self-join of documents, with a pluggable function that maps texts to token sets.

1. Compute each token's document frequency over the corpus and sort each set rarest token first. Documents that share
   too few tokens with the rest of the corpus are pruned here; in most corpora that is the majority.
2. Collapse duplicates into one node, and group similar nodes into blocks of bounded size.
3. Join blocks on their sets' prefix tokens. A large cluster of near-duplicates becomes a few blocks rather than many
   pairs. The blocks of a clique, whose nodes are already known to be linked, share one join group (`party`) and are
   never compared with each other.
4. For each pair of blocks that shares enough prefix tokens, filter and verify the set pairs in a single task.

When links are not counted, nodes already known to be connected need not be compared either. Skewed groups are then
first compared within blocks only, over a few rounds, and each large component found is treated like a clique.

The assignment of nodes to blocks affects only performance.
"""

from collections.abc import Callable
from fractions import Fraction
from functools import partial
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postsieve.llm.chunks import Chunks
from postsieve.llm.cliques import clique_edges, find_cliques
from postsieve.llm.groups import EDGE_SCHEMA, assign_components
from postsieve.llm.kernels import sets as steps
from postsieve.llm.kernels.counting import COUNT_DTYPE, add_counts
from postsieve.llm.staging import (
    find_skewed_groups,
    eager_shuffle_cleanup,
    write_to_staging,
    with_salt_count,
)
from postsieve.operators.joins import Lookup
from postsieve.operators.rings import connected_components
from postsieve.sources.scratch import checkpoint, scratch_scope

SETS_PER_BLOCK_SETTING = "spark.postsieve.llm.setsPerBlock"
# A set uses one unit of block capacity per this many tokens, with a minimum of one unit.
_TOKENS_PER_PLACE = 512
# Approximate maximum number of block-pair comparisons served by one replica of a block.
_TILES_PER_COPY = 32
_SET_SCHEMA = "doc_id bigint, row_hash bigint, size bigint, node string, home bigint, matches int, tokens array<bigint>"


def set_similarity_join(
    docs: DataFrame,
    tokens_of: Callable,
    threshold: float,
    max_matches: int = 1,
    partition_of: Callable[[Column], Column] = lambda size: F.lit(0),
    count_links: bool = True,
) -> DataFrame:
    """Return doc_id, row_hash, size, component_id, group_key and, if `count_links`, n_links for every row of `docs`.

    `tokens_of(texts)` returns text indices and 64-bit tokens. A set may require up to `max_matches` shared prefix
    tokens from its candidates. `partition_of` must be non-decreasing in the set size; it avoids comparing sets of very
    different sizes.
    """
    if not 0 < threshold <= 1 or max_matches < 1:
        raise ValueError(
            "threshold must be above 0 and at most 1, and max_matches at least 1"
        )
    exact_threshold = Fraction(threshold).limit_denominator(1_000_000)
    spark = docs.sparkSession
    sets_per_block = int(spark.conf.get(SETS_PER_BLOCK_SETTING, "512"))
    chunks = Chunks.of(docs)
    token_counts = chunks.round(
        partial(steps.count_tokens, tokens_of=tokens_of), COUNT_DTYPE, add_counts
    )
    build_sets = partial(
        steps.describe_sets,
        buckets=chunks.buckets,
        tokens_of=tokens_of,
        threshold=exact_threshold,
        max_matches=max_matches,
    )
    with scratch_scope(), eager_shuffle_cleanup(spark):
        token_sets = write_to_staging(
            chunks.finish(build_sets, token_counts, _SET_SCHEMA)
        )
        nodes = write_to_staging(_collapse_duplicates(token_sets, exact_threshold))
        blocked_nodes, cliques = _assign_blocks(
            nodes, exact_threshold, sets_per_block, count_links
        )
        pairs = _find_candidate_party_pairs(
            blocked_nodes, exact_threshold, max_matches, partition_of, sets_per_block
        )
        if cliques and cliques.rows:
            edges = _compare(
                blocked_nodes,
                _expand_to_block_pairs(pairs, blocked_nodes),
                exact_threshold,
            ).unionByName(clique_edges(cliques))
        else:
            edges = _compare(blocked_nodes, pairs, exact_threshold)
        rows = token_sets.select("doc_id", "row_hash", "size", "node")
        labelled = assign_components(rows, "doc_id", nodes, edges)
        return checkpoint(labelled if count_links else labelled.drop("n_links"))


def _min_overlap(size: str, share: Fraction) -> Column:
    return F.expr(
        f"(({size}) * {share.numerator} + {share.denominator - 1}) div {share.denominator}"
    )


def _collapse_duplicates(token_sets: DataFrame, threshold: Fraction) -> DataFrame:
    shared_cols = (
        F.first(name).alias(name) for name in ("size", "home", "matches", "tokens")
    )
    candidate_sets = token_sets.filter(F.col("node").isNotNull())
    nodes = candidate_sets.groupBy("node").agg(
        F.count("*").alias("members"), F.min("doc_id").alias("first_id"), *shared_cols
    )
    members_are_linked = F.size("tokens") >= _min_overlap(
        "2 * size - size(tokens)", threshold
    )
    return nodes.withColumn(
        "inner_links", F.when(members_are_linked, F.col("members") - 1).otherwise(0)
    )


def _places() -> Column:
    return F.greatest(F.col("size") / _TOKENS_PER_PLACE, F.lit(1))


def _collect_sets() -> Column:
    return F.collect_list(
        F.struct("node", "members", "size", "matches", "tokens")
    ).alias("sets")


def _with_block_id(nodes: DataFrame, skewed_groups: Lookup) -> DataFrame:
    salt = F.pmod(F.xxhash64("node", "home"), "parts")
    return (
        with_salt_count(nodes, skewed_groups)
        .withColumn("block", F.xxhash64("home", salt))
        .drop("parts")
    )


def _assign_blocks(
    nodes: DataFrame, threshold: Fraction, sets_per_block: int, count_links: bool
) -> tuple[DataFrame, Lookup | None]:
    """Return the nodes with `block` and `party` added, and the cliques if any. Outside cliques, `party` equals `block`."""
    skewed_groups = find_skewed_groups(nodes, "home", _places(), sets_per_block)
    in_clique = F.lit(False)
    cliques = None
    if skewed_groups.rows:
        if count_links:
            cliques = find_cliques(nodes, skewed_groups, threshold)
        else:
            cliques = _find_large_components(
                skewed_groups.attach(nodes, "inner").drop("parts"),
                threshold,
                sets_per_block,
            )
        nodes = nodes.join(cliques.select("clique").join_side, "node", "left")
        in_clique = F.col("clique").isNotNull()
        nodes = nodes.withColumn(
            "home", F.when(in_clique, F.xxhash64("clique")).otherwise(F.col("home"))
        )
        skewed_groups = find_skewed_groups(nodes, "home", _places(), sets_per_block)
    blocked_nodes = _with_block_id(nodes, skewed_groups)
    return (
        blocked_nodes.withColumn(
            "party", F.when(in_clique, F.col("home")).otherwise(F.col("block"))
        ),
        cliques,
    )


def _find_large_components(
    skewed_nodes: DataFrame, threshold: Fraction, sets_per_block: int
) -> Lookup:
    """Return node, members and the component leader (as `clique`) for nodes found in components larger than a block.

    Each round assigns every node to two blocks, using two new MinHashes of its tokens, and compares within blocks.
    Iteration continues only while the component count halves, so there are logarithmically many rounds of linear work.
    """
    n_nodes = n_components = skewed_nodes.count()
    components = skewed_nodes.select("node", F.col("node").alias("leader")).limit(0)
    for round_no in count():
        salted = skewed_nodes.withColumn(
            "salt", F.explode(F.lit([2 * round_no, 2 * round_no + 1]))
        )
        salted = salted.withColumn(
            "home",
            F.array_min(F.transform("tokens", lambda token: F.xxhash64(token, "salt"))),
        )
        blocks = _with_block_id(
            salted, find_skewed_groups(salted, "home", _places(), sets_per_block)
        ).groupBy("block")
        tiles = (
            blocks.agg(_collect_sets())
            .filter(F.size("sets") > 1)
            .select(F.array("sets").alias("blocks"))
        )
        edges = tiles.mapInArrow(
            partial(steps.compare_blocks, threshold=threshold), EDGE_SCHEMA
        ).drop("n_links")
        n_merged = F.count_if(F.col("node") != F.col("leader"))
        leaders = Lookup.of(
            connected_components(edges.union(components)), "node", merged=n_merged
        )
        components = leaders.table
        prev_n_components = n_components
        n_components = n_nodes - leaders.totals["merged"]
        if n_components <= sets_per_block or 2 * n_components > prev_n_components:
            break
    large_components = find_skewed_groups(
        components, "leader", F.lit(1), sets_per_block
    ).attach(components, "inner")
    return Lookup.of(
        large_components.select(
            "node", F.lit(1).alias("members"), F.col("leader").alias("clique")
        ),
        "node",
    )


def _find_candidate_party_pairs(
    nodes: DataFrame,
    threshold: Fraction,
    max_matches: int,
    partition_of: Callable,
    max_postings: int,
) -> DataFrame:
    """Return (one, other) pairs of distinct parties that may contain similar sets. The larger set is the probe side."""

    def build_prefix_postings(
        sets: DataFrame, prefix_length: Column, partitions: Column
    ) -> DataFrame:
        tokens = sets.withColumn(
            "token", F.explode(F.slice("tokens", 1, prefix_length.cast("int")))
        )
        partitioned_tokens = tokens.withColumn("partition", F.explode(partitions))
        return partitioned_tokens.groupBy(
            F.xxhash64("token", "partition").alias("key"), "party"
        ).agg(
            F.min("size").alias("smallest"),
            F.max("size").alias("largest"),
            F.min("matches").alias("matches"),
        )

    min_overlap = _min_overlap("size", threshold)
    size_partition = partition_of(F.col("size"))
    probes = build_prefix_postings(
        nodes,
        F.size("tokens") - min_overlap + F.col("matches"),
        F.sequence(partition_of(min_overlap), size_partition),
    )
    slack = F.size("tokens") - _min_overlap("size", steps.min_overlap_ratio(threshold))
    index = write_to_staging(
        build_prefix_postings(
            nodes.filter(slack >= 0), slack + max_matches, F.array(size_partition)
        ).drop("matches")
    )

    # Salt long posting lists to avoid join skew, and replicate each probe across all salts.
    skewed_keys = find_skewed_groups(index, "key", F.lit(1), max_postings)
    index = (
        with_salt_count(index, skewed_keys)
        .withColumn("part", F.pmod("party", "parts"))
        .alias("index")
    )
    prefix_matches = (
        _replicate_across_salts(probes, skewed_keys)
        .alias("probe")
        .join(index, ["key", "part"])
        .filter(
            (F.col("probe.party") != F.col("index.party"))
            & (F.col("index.smallest") <= F.col("probe.largest"))
            & (F.col("index.largest") >= _min_overlap("probe.smallest", threshold))
        )
    )
    pair_cols = F.col("probe.party").alias("probing"), F.col("index.party").alias(
        "indexed"
    )
    candidate_pairs = (
        prefix_matches.groupBy(*pair_cols)
        .agg((F.count("*") >= F.min("matches")).alias("enough"))
        .filter("enough")
    )
    return candidate_pairs.select(
        F.least("probing", "indexed").alias("one"),
        F.greatest("probing", "indexed").alias("other"),
    ).distinct()


def _expand_to_block_pairs(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Expand each pair of parties into all pairs of their blocks."""
    blocks = checkpoint(nodes.select(F.col("party").alias("one"), "block").distinct())
    for _ in range(2):
        pairs = pairs.join(blocks, "one").select(
            F.col("other").alias("one"), F.col("block").alias("other")
        )
    return pairs


def _compare(nodes: DataFrame, pairs: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the edges between the blocks of each pair, and within each block that is not part of a clique."""
    blocks = nodes.groupBy("block", "party").agg(_collect_sets())
    self_join_blocks = blocks.filter(
        (F.col("party") == F.col("block")) & (F.size("sets") > 1)
    )

    requests = checkpoint(pairs.withColumn("block", F.explode(F.array("one", "other"))))
    hot_blocks = find_skewed_groups(requests, "block", F.lit(1), _TILES_PER_COPY)
    requests = with_salt_count(requests, hot_blocks).withColumn(
        "part", F.pmod(F.xxhash64("one", "other"), "parts")
    )
    requested_blocks = requests.join(
        _replicate_across_salts(blocks, hot_blocks), ["block", "part"]
    )
    block_pairs = requested_blocks.groupBy("one", "other").agg(
        F.collect_list("sets").alias("blocks")
    )
    tiles = block_pairs.select("blocks").union(self_join_blocks.select(F.array("sets")))
    return tiles.mapInArrow(
        partial(steps.compare_blocks, threshold=threshold), EDGE_SCHEMA
    )


def _replicate_across_salts(rows: DataFrame, skewed_groups: Lookup) -> DataFrame:
    return with_salt_count(rows, skewed_groups).withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    )
