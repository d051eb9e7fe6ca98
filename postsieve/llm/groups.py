"""Assign a connected component and a link count to every row, given the edges of a similarity join.

Rows that are identical for the purposes of the join form one *node*. Tasks never emit all matching pairs. For each
linked node, a task emits its link count and an edge to its local component's representative, preserving connectivity.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsieve.operators.rings import connected_components
from postsieve.sources.scratch import checkpoint

EDGE_SCHEMA = "node string, neighbour string, n_links bigint"


def assign_components(
    rows: DataFrame, id_column: str, nodes: DataFrame, edges: DataFrame
) -> DataFrame:
    """Replace `node` with n_links, component_id (the smallest id in the component) and group_key (null if unlinked).

    `node` is null for rows that cannot be linked. `nodes` has node, first_id (the smallest id among its rows) and
    inner_links (the number of links each of its rows has within the node).
    """
    edges = checkpoint(
        edges.groupBy("node", "neighbour").agg(F.sum("n_links").alias("n_links"))
    )
    components = connected_components(edges.select("node", "neighbour"))
    outer_links = (
        edges.groupBy("node")
        .agg(F.sum("n_links").alias("outer_links"))
        .join(components, "node")
    )
    n_links = (F.col("inner_links") + F.zeroifnull("outer_links")).alias("n_links")
    linked_nodes = nodes.join(outer_links, "node", "left").select(
        "node", "first_id", n_links, F.coalesce("leader", "node").alias("group_key")
    )
    linked_nodes = checkpoint(linked_nodes.filter(F.col("n_links") > 0))
    component_ids = checkpoint(
        linked_nodes.groupBy("group_key").agg(F.min("first_id").alias("component_id"))
    )
    # Both joins read materialized data on each side, which lets adaptive query execution split a skewed group or node.
    labels = linked_nodes.join(component_ids, "group_key").drop("first_id")
    has_node = F.col("node").isNotNull()
    labelled = (
        rows.filter(has_node)
        .join(labels, "node", "left")
        .unionByName(rows.filter(~has_node), True)
    )
    return labelled.withColumns(
        {
            "n_links": F.zeroifnull("n_links"),
            "component_id": F.coalesce("component_id", id_column),
        }
    ).drop("node")
