"""Detection of large near-duplicate cliques without pairwise comparisons.

Jaccard distance satisfies the triangle inequality, so all sets within half the maximum distance of a centroid match
each other. A template with millions of slightly different copies therefore takes linear rather than quadratic time.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsieve.operators.joins import Lookup


def find_cliques(nodes: DataFrame, hot_buckets: Lookup, threshold: Fraction) -> Lookup:
    """Return (node, members, clique) for nodes close enough to the centroid of one of the `hot_buckets`.

    Buckets are keyed by `home`. A bucket's centroid is the set of tokens present in a majority of its nodes. A token
    that qualifies in several buckets is assigned to the one where its count is highest, so near duplicates that fall
    into different buckets still share a centroid.
    """
    tokens = nodes.select(
        "node", "members", "size", "home", F.explode("tokens").alias("token")
    )
    bucket_sizes = Lookup.of(
        hot_buckets.attach(nodes, "inner")
        .groupBy("home")
        .agg(F.count("*").alias("nodes")),
        "home",
    )
    token_counts = (
        bucket_sizes.attach(tokens, "inner").groupBy("token", "home", "nodes").count()
    )
    centroids = token_counts.filter(2 * F.col("count") > F.col("nodes")).groupBy(
        "token"
    )
    centroids = Lookup.of(
        centroids.agg(F.max(F.struct("count", "home"))["home"].alias("clique")), "token"
    )
    centroid_sizes = Lookup.of(
        centroids.table.groupBy("clique").agg(F.count("*").alias("centre_size")),
        "clique",
    )

    candidates = centroid_sizes.attach(
        centroids.attach(tokens, "inner")
        .groupBy("node", "members", "size", "clique")
        .count()
    )
    overlap = F.col("count")
    min_similarity = (1 + threshold) / 2
    is_close = (
        overlap * min_similarity.denominator
        >= (F.col("size") + F.col("centre_size") - overlap) * min_similarity.numerator
    )
    return Lookup.of(
        candidates.filter(is_close).select("node", "members", "clique"), "node"
    )


def clique_edges(cliques: Lookup) -> DataFrame:
    """Return (node, neighbour, n_links) edges that connect each node to the smallest node in its clique."""
    totals = cliques.table.groupBy("clique").agg(
        F.min("node").alias("neighbour"), F.sum("members").alias("total")
    )
    joined_df = Lookup.of(totals, "clique").attach(cliques.table)
    return joined_df.select(
        "node", "neighbour", (F.col("total") - F.col("members")).alias("n_links")
    )
