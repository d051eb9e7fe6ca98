"""Spam rings: connected components of relays and contact numbers that co-occur in spam."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsieve.functions.labels import SPAM
from postsieve.functions.rules import extract_contact_numbers, extract_relay_address
from postsieve.kernels.components import label_components
from postsieve.operators.joins import Lookup
from postsieve.sources.scratch import checkpoint, checkpoint_with_aggregates

# Once contraction leaves at most this many edges, the remaining graph is processed in a single task.
MAX_LOCAL_EDGES = 200_000


def find_rings(mails: DataFrame) -> DataFrame:
    """Return kind, node, ring and ring_size. Each spam mail adds an edge from its relay to each of its contact numbers.

    A ring is identified by its lexicographically smallest relay.
    """
    edges = mails.filter(F.col("label") == SPAM).select(
        F.explode(extract_contact_numbers(F.col("text"))).alias("node"),
        extract_relay_address(F.col("text")).alias("neighbour"),
    )
    members = checkpoint(
        connected_components(edges.filter(F.col("neighbour").isNotNull()))
    )
    # Contact numbers are all digits, so any node containing a dot is a relay.
    is_relay = F.col("node").contains(".")
    rings = members.groupBy("leader").agg(
        F.min(F.when(is_relay, F.col("node"))).alias("ring"),
        F.count("*").alias("ring_size"),
    )
    kind = F.when(is_relay, "relay").otherwise("contact").alias("kind")
    return (
        Lookup.of(rings, "leader")
        .attach(members)
        .select(kind, "node", "ring", "ring_size")
    )


def connected_components(
    edges: DataFrame, max_local_links: int = MAX_LOCAL_EDGES
) -> DataFrame:
    """Return (node, leader) for every endpoint of the (node, neighbour) edges. Connected nodes share a leader.

    Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
    analysis", 2020): every node merges into the node with the lowest hash among itself and its neighbours.
    Each step removes a constant fraction of the nodes, so even a long chain takes logarithmically many
    steps, and no step collects a node's neighbours or a whole component into one task.
    """
    edges = checkpoint(edges.distinct())
    steps: list[Lookup] = []
    while True:
        steps.append(_choose_random_leaders(edges, len(steps)))
        edges, metrics = checkpoint_with_aggregates(
            _contract_edges(edges, steps[-1]), links=F.count("*")
        )
        if metrics["links"] <= max_local_links:
            break

    leaders = edges.coalesce(1).mapInArrow(
        label_components, "node string, leader string"
    )
    # A component that is fully contracted early keeps its leader from that step. Leaders always belong
    # to their component, so leaders of different components cannot collide.
    for step in reversed(steps):
        later_leaders = Lookup.of(leaders.toDF("leader", "later_leader"), "leader")
        leaders = later_leaders.attach(step.table).select(
            "node", F.coalesce("later_leader", "leader").alias("leader")
        )
    return leaders


def _choose_random_leaders(edges: DataFrame, seed: int) -> Lookup:
    hashes = [F.xxhash64(F.lit(seed), endpoint) for endpoint in ("node", "neighbour")]
    min_hash_node = F.when(hashes[0] <= hashes[1], F.col("node")).otherwise(
        F.col("neighbour")
    )
    candidates = edges.withColumns(
        {
            "ends": F.array("node", "neighbour"),
            "leader": min_hash_node,
            "luck": F.least(*hashes),
        }
    )
    candidates = candidates.select(F.explode("ends").alias("node"), "leader", "luck")
    return Lookup.of(
        candidates.groupBy("node").agg(F.min_by("leader", "luck").alias("leader")),
        "node",
    )


def _contract_edges(edges: DataFrame, leaders: Lookup) -> DataFrame:
    for _ in range(2):
        edges = leaders.attach(edges).select(
            F.col("neighbour").alias("node"), F.col("leader").alias("neighbour")
        )
    endpoints = F.least("node", "neighbour").alias("node"), F.greatest(
        "node", "neighbour"
    ).alias("neighbour")
    return (
        edges.filter(F.col("node") != F.col("neighbour")).select(*endpoints).distinct()
    )
