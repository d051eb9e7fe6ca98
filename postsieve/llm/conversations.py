"""Build a prefix trie over conversations to find shared prefixes and the training tokens saved by sharing them.

Conversations are sharded by id. Each shard builds an inverted index from (position, turn) pairs to bitsets of
conversations and traverses its own trie depth first, intersecting a node's bitset with these postings to get its
children. Spark then sums the shards' popcounts per node, so even a very common prefix produces only one row per shard.

For subtree aggregates, each node is counted in the one shard that holds its smallest member, which also holds all its
ancestors. The number of shuffles is therefore independent of the depth. Only hashes of the turns are shuffled.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from postsieve.llm.kernels.bitmaps import (
    SHARD_NODE_SCHEMA,
    digest_lists,
    sum_subtrees,
    walk_shards,
)
from postsieve.llm.kernels.words import count_words
from postsieve.llm.staging import write_to_staging
from postsieve.operators.joins import Lookup
from postsieve.operators.ordering import aggregate_preceding_rows

TURNS_PER_SHARD = 8192
_NAME = ["high", "low"]
_NODE = ["conv_id", "depth"]
_SUM_COLUMNS = ("n_children", "n_leaves", "saved_tokens")
_PARTIAL_TOTALS_SCHEMA = ", ".join(
    f"{name} bigint"
    for name in (*_NODE, "n_convs", "words", "parent_conv_id", *_SUM_COLUMNS)
)


@dataclass(frozen=True)
class PrefixTrie:
    """A trie with one node per distinct conversation prefix, keyed by `depth` and its smallest member, `conv_id`.

    `nodes` also has parent_conv_id (null for the root), n_convs (member count), n_children, n_leaves (leaves in its
    subtree), saved_tokens (the words in its subtree that need not be repeated for each member) and the `words` of its
    last turn. `ends` lists the `conv_ids` that end at each node, in sorted chunks of at most one shard each. `turns`
    holds the hashed turns that the trie was built from.
    """

    nodes: DataFrame
    ends: DataFrame
    turns: DataFrame

    def with_texts(self, conversations: DataFrame) -> DataFrame:
        """Return the nodes with the `role` and `text` of their last turn (null for the root).

        Each shared prefix is stored once, and the path from the root to a node in `ends` reconstructs its
        conversations. The same text may appear at any number of nodes.
        """
        last_turns = self.turns.select(
            "conv_id", (F.col("position") + 1).alias("depth"), "digest"
        )
        nodes = self.nodes.join(last_turns.hint("merge"), _NODE, "left")
        texts = (
            _normalize_turns(conversations)
            .select(_turn_digest(), "role", "text")
            .distinct()
        )
        return (
            Lookup.of(texts, "digest")
            .attach(nodes)
            .select(*self.nodes.columns, "role", "text")
        )

    def with_end_digests(self) -> DataFrame:
        """Return the nodes with ends_sha256, the hash of the sorted, comma-separated ids that end at each node.

        SHA-256 cannot be parallelized, so one task streams through a node's chunks without holding them all in memory.
        """
        joined_ids = (
            F.array_join(F.col("conv_ids").cast("array<string>"), ",")
            .cast("binary")
            .alias("listed")
        )
        sorted_ends = self.ends.repartition(*_NODE).sortWithinPartitions(
            *_NODE, F.col("conv_ids")[0]
        )
        schema = "conv_id bigint, depth bigint, ends_sha256 string"
        digests = sorted_ends.select(*_NODE, joined_ids).mapInArrow(
            digest_lists, schema
        )
        nodes = self.nodes.join(digests.hint("merge"), _NODE, "left")
        return nodes.withColumn(
            "ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256))
        )


def prefix_trie(
    conversations: DataFrame, shard_turns: int = TURNS_PER_SHARD
) -> PrefixTrie:
    """Build the trie from rows of (conv_id, turn, role, text). See `hash_turns` and `build_trie` for edge cases."""
    return build_trie(hash_turns(conversations), shard_turns)


def hash_turns(conversations: DataFrame) -> DataFrame:
    """Return conv_id, position (zero-based), `digest` (a 128-bit hash of role and text) and `words` for every turn.

    Turns are ordered by `turn`, nulls first, with ties broken by role and text. Duplicate rows count as separate turns.
    A null role or text is treated as empty, and rows with a null conv_id are dropped. Each text is read once, in full,
    and is shuffled only if its turn number is tied. Other columns are ignored.
    """
    rows = _normalize_turns(conversations).withColumn(
        "slot", F.xxhash64("conv_id", "turn")
    )
    tied_slots = Lookup.of(
        rows.groupBy("slot").count().where(F.col("count") > 1), "slot"
    )
    hashed = tied_slots.attach(rows).select(
        "conv_id",
        "turn",
        F.when(F.col("count").isNotNull(), F.struct("role", "text")).alias("tie"),
        F.monotonically_increasing_id().alias("copy"),
        _turn_digest(),
        F.arrow_udf(count_words, "bigint")("text").alias("words"),
    )
    ranked = aggregate_preceding_rows(
        write_to_staging(hashed),
        ["conv_id"],
        ["turn", "tie", "copy"],
        earlier=(F.sum, F.lit(1)),
    )
    return ranked.select(
        "conv_id", F.zeroifnull("earlier").alias("position"), "digest", "words"
    )


def build_trie(turns: DataFrame, shard_turns: int = TURNS_PER_SHARD) -> PrefixTrie:
    """Build the trie from hashed turns, whose positions must be contiguous.

    A row with a null position declares a conversation without adding a turn. A conversation without turns ends at the
    root. Empty input produces no nodes, not even a root. Long conversations are split into segments, so a task holds
    about `shard_turns` turns at a time. The result does not depend on `shard_turns`.
    """
    if shard_turns < 1:
        raise ValueError("shard_turns must be at least 1")
    segments = _stretches(turns, shard_turns).repartitionByRange("depth", "conv_id")
    segments = segments.sortWithinPartitions("depth", "conv_id")
    shard_nodes = write_to_staging(
        segments.mapInArrow(
            partial(walk_shards, shard_turns=shard_turns),
            from_arrow_schema(SHARD_NODE_SCHEMA),
        )
    )
    shard_nodes = write_to_staging(_add_global_totals(shard_nodes))

    partial_totals = (
        _add_downstream_totals(shard_nodes, shard_turns)
        .groupBy("shard")
        .applyInArrow(sum_subtrees, _PARTIAL_TOTALS_SCHEMA)
    )
    nodes = partial_totals.groupBy(*_NODE).agg(
        *(F.max(name).alias(name) for name in ("parent_conv_id", "n_convs")),
        *(F.sum(name).alias(name) for name in _SUM_COLUMNS),
        F.max("words").alias("words"),
    )
    return PrefixTrie(
        nodes,
        shard_nodes.where(F.size("ending") > 0).select(
            *_NODE, F.col("ending").alias("conv_ids")
        ),
        turns,
    )


def _normalize_turns(conversations: DataFrame) -> DataFrame:
    role, text = (
        F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
        for name in ("role", "text")
    )
    return conversations.select(
        F.col("conv_id").cast("bigint"), "turn", role, text
    ).dropna(subset="conv_id")


def _turn_digest() -> Column:
    turn = F.concat_ws(":", F.length("role"), "role", "text")
    return F.unhex(F.left(F.sha2(turn, 256), F.lit(32))).alias("digest")


def _stretches(turns: DataFrame, segment_length: int) -> DataFrame:
    """Split each conversation's postings into segments, each with its start node and whether more segments follow."""
    position = F.col("position")
    hash_halves = {
        name: F.xxhash64(F.substring("digest", start, 8), position)
        for name, start in zip(_NAME, (1, 9))
    }
    hash_halves = {
        name: F.when(position.isNotNull(), half) for name, half in hash_halves.items()
    }
    by_segment = turns.withColumns(hash_halves).groupBy(
        "conv_id", F.zeroifnull(position - position % segment_length).alias("depth")
    )

    # Only conversations that fill a segment can have several, so only their per-segment hashes go through the window.
    segment_hashes = by_segment.agg(
        F.count(position).alias("size"),
        *(F.bit_xor(name).alias(name) for name in _NAME),
    )
    window = Window.partitionBy("conv_id").orderBy("depth")
    prefix_hashes = (
        F.bit_xor(name)
        .over(window.rowsBetween(Window.unboundedPreceding, -1))
        .alias(name)
        for name in _NAME
    )
    continues = F.lead("depth").over(window).isNotNull().alias("continues")
    start_nodes = Lookup.of(
        segment_hashes.where(F.col("depth") + F.col("size") >= segment_length).select(
            *_NODE, *prefix_hashes, continues
        ),
        *_NODE,
    )

    postings = F.sort_array(
        F.collect_list(
            F.when(position.isNotNull(), F.struct("position", *_NAME, "words"))
        )
    )
    segments = by_segment.agg(postings.alias("turns")).join(
        start_nodes.join_side, _NODE, "left"
    )
    return segments.fillna({"high": 0, "low": 0, "continues": False})


def _add_global_totals(shard_nodes: DataFrame) -> DataFrame:
    """Add the global key and counts to each shard's nodes. `leaves` and `saved` are zero outside the owning shard."""
    global_totals = shard_nodes.groupBy(*_NAME).agg(
        F.min("first_member").alias("conv_id"),
        F.sum("members").alias("n_convs"),
        F.sum(F.size("ending")).alias("n_ends"),
    )
    is_owned = (F.col("members") > 0) & (F.col("first_member") == F.col("conv_id"))
    return shard_nodes.join(global_totals.hint("merge"), _NAME).select(
        *(
            "shard",
            "node_no",
            "parent_no",
            *_NODE,
            "n_convs",
            "words",
            "members",
            "ending",
            "continuing",
        ),
        is_owned.alias("is_owned"),
        (is_owned & (F.col("n_ends") == F.col("n_convs")))
        .cast("bigint")
        .alias("leaves"),
        (is_owned.cast("bigint") * (F.col("n_convs") - 1) * F.col("words")).alias(
            "saved"
        ),
    )


def _add_downstream_totals(shard_nodes: DataFrame, segment_length: int) -> DataFrame:
    """At each node where a long conversation exits a shard, add the totals that it owns in later segments."""
    metrics = ("leaves", "saved")
    shard_node_key = ["shard", "node_no"]
    segment_start = F.col("depth") - 1 - (F.col("depth") - 1) % segment_length
    segment_totals = shard_nodes.where(F.col("depth") > segment_length).groupBy(
        "conv_id", segment_start.alias("depth")
    )
    segment_totals = segment_totals.agg(*(F.sum(name).alias(name) for name in metrics))
    exit_nodes = shard_nodes.select(
        *shard_node_key, F.explode("continuing").alias("conv_id"), "depth"
    )
    window = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    downstream = exit_nodes.unionByName(segment_totals, allowMissingColumns=True)
    downstream = downstream.select(
        *shard_node_key, *(F.sum(name).over(window).alias(name) for name in metrics)
    ).dropna(subset="node_no")
    downstream = downstream.groupBy(*shard_node_key).agg(
        F.struct(*(F.sum(name).alias(name) for name in metrics)).alias("later")
    )
    joined = shard_nodes.drop("ending", "continuing").join(
        Lookup.of(downstream, *shard_node_key).join_side, shard_node_key, "left"
    )
    return joined.withColumns(
        {name: F.col(name) + F.zeroifnull(f"later.{name}") for name in metrics}
    ).drop("later")
