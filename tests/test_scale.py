"""Tests for large-data and skew handling, and for the structure of physical query plans."""

import random
from itertools import accumulate

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from postsieve.kernels.components import label_components
from postsieve.operators.evaluation import compute_roc_auc
from postsieve.operators.joins import Lookup
from postsieve.operators.ordering import aggregate_preceding_rows, add_row_numbers
from postsieve.operators.reputation import with_leave_one_out_vote
from postsieve.operators.rings import connected_components
from postsieve.plans import features, rules, text
from tests.compare import assert_same_rows, collect_rows


def get_query_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


def get_largest_partition_fraction(df):
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def find_connected_components(assignments):
    components = {}
    for node, component_id in assignments:
        components.setdefault(component_id, set()).add(node)
    return sorted(map(sorted, components.values()))


@pytest.mark.parametrize("how", ["left", "inner"])
def test_hot_null_and_unmatched_keys_do_not_skew_large_join(
    spark, as_if_large, configure, how
):
    configure("spark.sql.files.minPartitionNum", 8)
    key_expr = (
        "CASE id % 4 WHEN 0 THEN 8 WHEN 1 THEN NULL WHEN 2 THEN -1 ELSE id END AS key"
    )
    skewed_df = spark.range(0, 8000, numPartitions=8).selectExpr(key_expr, "id")
    lookup_df = spark.range(4000).selectExpr("id AS key", "-id AS value")
    lookup = Lookup.of(lookup_df, "key")
    joined_df = lookup.attach(skewed_df, how)
    assert not lookup.is_small and get_largest_partition_fraction(joined_df) < 0.2
    assert_same_rows(joined_df, collect_rows(skewed_df.join(lookup_df, "key", how)))


def test_row_numbers_follow_code_point_order_across_range_partitions(
    spark, as_if_large
):
    words = [f"{prefix}{n}" for prefix in "aZé发ｚ𐐨" for n in range(50)]
    numbered_df, count = add_row_numbers(
        spark.createDataFrame(words, "string").toDF("word"), ["word"], "place", start=1
    )
    assert count == 300 and get_largest_partition_fraction(numbered_df) < 0.3
    assert_same_rows(
        numbered_df,
        [(word, row_number) for row_number, word in enumerate(sorted(words), 1)],
    )


def test_running_totals_split_hot_key_across_partitions(spark, as_if_large):
    skewed_df = spark.range(3000).selectExpr("if(id % 10 < 8, 5, id % 20) AS key", "id")
    totals_df = aggregate_preceding_rows(
        skewed_df, ["key"], ["id"], before=(F.sum, F.col("id"))
    )
    expected = []
    for key in (5, 8, 9, 18, 19):
        ids = [n for n in range(3000) if (5 if n % 10 < 8 else n % 20) == key]
        expected += [(key, n, total) for n, total in zip(ids, [None, *accumulate(ids)])]
    assert_same_rows(totals_df, expected)
    assert get_largest_partition_fraction(totals_df.filter("before >= 0")) < 0.5


def test_auc_handles_ties_across_range_partitions(spark, as_if_large):
    rng = random.Random(4)
    rows = [
        (label := rng.randrange(2), float(rng.randrange(40) + 9 * label), 0.0)
        for _ in range(300)
    ]
    spam_scores, ham_scores = (
        [score for label, score, _ in rows if label == target_label]
        for target_label in (1, 0)
    )
    auc = (
        sum((s > h) + (s == h) / 2 for s in spam_scores for h in ham_scores)
        / len(spam_scores)
        / len(ham_scores)
    )
    scored_df = spark.createDataFrame(rows, "label int, useful double, constant double")
    expected = [
        ("useful", len(spam_scores), len(ham_scores), auc),
        ("constant", len(spam_scores), len(ham_scores), 0.5),
    ]
    assert_same_rows(compute_roc_auc(scored_df, ["useful", "constant"]), expected)


def test_connected_components_finds_chain_star_and_pair(spark):
    components = [
        [f"chain{n}" for n in range(200)],
        [f"spoke{n}" for n in range(200)],
        ["left", "right"],
    ]
    edges = [
        *zip(components[0], components[0][1:]),
        *(("spoke0", spoke) for spoke in components[1][1:]),
        *[tuple(components[2])] * 2,
    ]
    result_df = connected_components(
        spark.createDataFrame(edges, "node string, neighbour string"),
        max_local_links=20,
    )
    assert find_connected_components(collect_rows(result_df)) == sorted(
        map(sorted, components)
    )


@settings(deadline=None)
@given(
    st.lists(st.tuples(*[st.sampled_from("abcdefghijkl")] * 2), min_size=1, max_size=14)
)
def test_label_components_matches_reference_on_small_graphs(edges):
    components = []
    for edge in map(set, edges):
        components = [component for component in components if not component & edge] + [
            edge.union(*(c for c in components if c & edge))
        ]
    (batch,) = label_components(
        [pa.record_batch(list(zip(*edges)), names=["node", "neighbour"])]
    )
    assert find_connected_components(zip(*batch.to_pydict().values())) == sorted(
        map(sorted, components)
    )


def test_leave_one_out_vote_excludes_own_label(spark):
    rows = [(1, "a", 1), (2, "a", 1), (3, "a", 0), (4, "b", 1), (5, None, 0)]
    result_df = with_leave_one_out_vote(
        spark.createDataFrame(rows, "mail_id long, relay string, label int")
    )
    assert_same_rows(
        result_df.select("mail_id", "trust"), [(1, 1), (2, 1), (3, -1), (4, 0), (5, 0)]
    )


def test_rules_run_in_jvm_with_column_pruning_and_filter_pushdown(
    spark, sample_tables, capsys
):
    plan = get_query_plan(rules.ip_reputation_fit(spark, sample_tables), capsys)
    assert "Python" not in plan and "mailbox_id" not in plan
    assert "PushedFilters: [In(label, [0,1])" in plan and "partial_max_by" in plan


def test_spaced_term_counts_run_in_jvm_without_shuffle(spark, sample_tables, capsys):
    plan = get_query_plan(text.spaced_term_counts(spark, sample_tables), capsys)
    assert plan.count("sort_array") == 1 and not any(
        keyword in plan for keyword in ("Python", "Arrow", "hashpartitioning")
    )
