"""Near-duplicate document detection using the exact Jaccard similarity of word shingles.

Candidates are generated by adaptive prefix filtering (Wang, Li and Feng, "Can we beat the prefix filtering?", 2012).
Two similar sets share at least one of their rarest few shingles; if both prefixes are k shingles longer, they share k
more. For each document, corpus shingle counts are used to estimate the prefix length that minimizes the combined cost
of filtering and verification, and its candidates must have the corresponding number of matches.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsieve.llm.kernels.sets import shingles
from postsieve.llm.set_join import set_similarity_join
from postsieve.llm.texts import row_hash
from postsieve.operators.joins import Lookup

# Rows with more duplicates than this are handled map-side, since a shuffle would send all copies to one partition.
_HOT_KEY_THRESHOLD = 1000


def find_near_duplicate_groups(
    docs: DataFrame,
    threshold: float = 0.75,
    width: int = 5,
    max_matches: int = 6,
    count_links: bool = True,
) -> DataFrame:
    """Link documents whose sets of `width`-word shingles have a Jaccard similarity of at least `threshold`.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than `width` words is a single shingle.
    `max_matches` limits how far a prefix is extended and never affects the result.

    Returns one row per input row: doc_id, n_shingles, component_id (the smallest doc_id in the connected component),
    n_links (the number of directly linked rows), and the row_hash and group_key used by `drop_near_duplicates`. Other
    columns are ignored. Null or blank texts are never linked. Rows with a duplicate or null doc_id are separate
    documents. A very long text is processed whole, using about 30 times its size in memory. Empty input returns no
    rows.

    Counting links is quadratic in the size of a loose cluster of near-duplicates. With `count_links=False`, n_links is
    omitted and the same groups are found in roughly linear time.
    """
    if width < 1:
        raise ValueError("width must be at least 1")
    groups = set_similarity_join(
        docs,
        partial(shingles, width=width),
        threshold,
        max_matches,
        count_links=count_links,
    )
    link_cols = ["n_links"] if count_links else []
    return groups.select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        "component_id",
        *link_cols,
        "row_hash",
        "group_key"
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.75, width: int = 5
) -> DataFrame:
    """Keep the row with the smallest doc_id in each near-duplicate group, preserving all columns.

    Null doc_ids sort last, ties are broken by a hash of the text, and only one copy of a duplicate row is kept. Texts
    without words belong to no group, so all of them are kept.
    """
    row_key = F.struct(
        F.isnull("doc_id").alias("unnamed"),
        F.zeroifnull("doc_id").alias("id"),
        "row_hash",
    )
    groups = find_near_duplicate_groups(docs, threshold, width, count_links=False)
    groups = groups.select("group_key", row_key.alias("identity"))
    ungrouped_keys = groups.filter(F.isnull("group_key")).distinct()
    canonical_keys = (
        groups.filter(F.isnotnull("group_key"))
        .groupBy("group_key")
        .agg(F.min("identity").alias("identity"))
    )
    rows = docs.select(
        F.col("doc_id").cast("bigint"), row_hash(), F.struct("*").alias("row")
    )
    rows = rows.select(row_key.alias("identity"), "row")
    rows, hot_blank_rows = _collapse_hot_duplicates(rows, groups)
    # Both joins reuse one shuffle of the rows, which also co-locates duplicates for dropDuplicates.
    deduplicated = rows.join(canonical_keys, "identity", "semi").dropDuplicates(
        ["identity"]
    )
    return (
        rows.join(ungrouped_keys, "identity", "semi")
        .unionByName(deduplicated)
        .unionByName(hot_blank_rows)
        .select("row.*")
    )


def _collapse_hot_duplicates(
    rows: DataFrame, groups: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the rows with hot keys deduplicated and, separately, all copies of the hot-key rows that have no words."""
    hot_keys = groups.groupBy(
        "identity", F.isnull("group_key").alias("is_blank")
    ).count()
    hot_keys = Lookup.of(
        hot_keys.filter(F.col("count") > _HOT_KEY_THRESHOLD).drop("count"), "identity"
    )
    if not hot_keys.rows:
        return rows, rows.limit(0)
    flagged = hot_keys.attach(rows)
    is_blank = F.col("is_blank")
    collapsed = flagged.filter(is_blank.isNull()).unionByName(
        flagged.filter(~is_blank).dropDuplicates(["identity"])
    )
    return collapsed.drop("is_blank"), flagged.filter(is_blank).drop("is_blank")
