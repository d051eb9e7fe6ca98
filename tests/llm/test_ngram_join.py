import random

import numpy as np
import pytest

from postsieve.llm import set_join
from postsieve.llm.kernels.sets import choose_prefix_matches
from postsieve.llm.ngram_join import drop_near_duplicates, find_near_duplicate_groups
from postsieve.llm.queries import near_duplicate_links, read_table
from postsieve.llm.set_join import SETS_PER_BLOCK_SETTING
from tests.compare import assert_same_rows, collect_rows, format_schema
from tests.llm.brute_force import (
    find_connected_components,
    find_similar_pairs,
    build_shingle_set,
)
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    documents,
    apply_random_edits,
    generate_near_duplicate_corpus,
    generate_text,
)


def expected_groups(rows, threshold=0.75, width=5):
    ids = [doc_id for doc_id, _ in rows]
    shingle_sets = [build_shingle_set(text, width) for _, text in rows]
    components = find_connected_components(
        ids, find_similar_pairs(shingle_sets, threshold)
    )
    return [
        (doc_id, len(shingles), *group)
        for doc_id, shingles, group in zip(ids, shingle_sets, components)
    ]


def run_near_duplicate_groups(spark, rows, *args):
    return find_near_duplicate_groups(documents(spark, rows), *args).drop(
        "row_hash", "group_key"
    )


@pytest.mark.parametrize(
    "threshold, width, max_matches",
    [(0.75, 5, 6), (0.4, 2, 20), (0.9, 1, 1), (1, 5, 3)],
)
def test_matches_brute_force(spark, threshold, width, max_matches):
    rows = generate_near_duplicate_corpus()
    assert_same_rows(
        run_near_duplicate_groups(spark, rows, threshold, width, max_matches),
        expected_groups(rows, threshold, width),
    )


def test_matches_brute_force_when_blocks_and_lists_overflow(spark, finely_divided):
    rows = generate_near_duplicate_corpus(seed=8)
    assert_same_rows(run_near_duplicate_groups(spark, rows), expected_groups(rows))


def test_large_cluster_near_threshold_and_very_long_documents(spark, configure):
    configure(SETS_PER_BLOCK_SETTING, 40)
    rng = random.Random(2)
    short_text = generate_text(rng, 90)
    long_text = generate_text(rng, 60_000)
    texts = [
        apply_random_edits(rng, short_text, rng.randint(2, 9)) for _ in range(300)
    ] + [long_text, apply_random_edits(rng, long_text, 500)]
    rows = list(enumerate(texts + texts[:1] * 150))
    assert_same_rows(run_near_duplicate_groups(spark, rows), expected_groups(rows))


def test_links_templated_documents_without_pairwise_comparison(
    spark, configure, monkeypatch
):
    configure(SETS_PER_BLOCK_SETTING, 50)
    rng = random.Random(5)
    original_compare = set_join._compare
    tile_counts = []
    template = generate_text(rng, 200).split()

    def spy_compare(nodes, pairs, threshold):
        tile_counts.append(pairs.count())
        return original_compare(nodes, pairs, threshold)

    def fill_template(doc_id, positions):
        return " ".join(
            f"x{doc_id}" if i in positions else word for i, word in enumerate(template)
        )

    monkeypatch.setattr(set_join, "_compare", spy_compare)
    rows = [(n, fill_template(n, rng.sample(range(200), 2))) for n in range(5000)] + [
        (-1, fill_template(-1, (9, 50, 90, 150)))
    ]
    outlier = build_shingle_set(rows[-1][1])
    matches_outlier = [
        4 * len(outlier & shingles) >= 3 * len(outlier | shingles)
        for shingles in (build_shingle_set(text) for _, text in rows[:-1])
    ]
    expected = [
        (n, 196, -1, 4999 + is_match) for n, is_match in enumerate(matches_outlier)
    ] + [(-1, 196, -1, sum(matches_outlier))]
    assert_same_rows(run_near_duplicate_groups(spark, rows), expected)
    assert 0 < sum(matches_outlier) < 5000 and tile_counts[0] <= 5000 / 50


@pytest.mark.parametrize("sets_per_block", [3, 25])
def test_groups_without_link_counts_match_brute_force(
    spark, as_if_large, configure, sets_per_block
):
    configure(SETS_PER_BLOCK_SETTING, sets_per_block)
    rng = random.Random(sets_per_block)
    templates = [
        base_text := generate_text(rng, 90),
        apply_random_edits(rng, base_text, 3),
        generate_text(rng, 60),
    ]
    variants = [
        apply_random_edits(rng, rng.choice(templates), rng.randint(1, 4))
        for _ in range(500)
    ]
    rows = generate_near_duplicate_corpus(originals=8) + list(
        enumerate(variants + variants[::3], 10_000)
    )
    assert_same_rows(
        run_near_duplicate_groups(spark, rows, 0.75, 5, 6, False),
        [row[:3] for row in expected_groups(rows)],
    )


def test_comparisons_scale_near_linearly_for_loosely_connected_cluster(
    spark, configure, monkeypatch
):
    configure(SETS_PER_BLOCK_SETTING, 200)
    rng = random.Random(1)
    original_compare = set_join.steps.compare_blocks
    pair_count = spark.sparkContext.accumulator(0)
    template = generate_text(rng, 100).split()

    def spy_compare_blocks(batches, threshold):
        for batch in batches:
            pair_count.add(
                sum(
                    len(blocks[0]) * len(blocks[len(blocks) - 1])
                    for blocks in batch["blocks"]
                )
            )
            yield from original_compare([batch], threshold)

    def count_comparisons(n_docs):
        edits_per_doc = (
            {i: rng.choice("wxyz") for i in rng.sample(range(100), 2)}
            for _ in range(n_docs)
        )
        texts = (
            " ".join(edits.get(i, word) for i, word in enumerate(template))
            for edits in edits_per_doc
        )
        pair_count.value = 0
        groups_df = run_near_duplicate_groups(
            spark, enumerate(texts), 0.75, 5, 6, False
        )
        assert collect_rows(groups_df.groupBy("component_id").count()) == [(0, n_docs)]
        return pair_count.value

    monkeypatch.setattr(set_join.steps, "compare_blocks", spy_compare_blocks)
    assert count_comparisons(16_000) < 6 * count_comparisons(4000)


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{n}" for n in range(104)]
    rows = [(1, " ".join(words)), (2, " ".join(words[:79])), (3, " ".join(words[26:]))]
    assert_same_rows(
        run_near_duplicate_groups(spark, rows),
        [(1, 100, 1, 1), (2, 75, 1, 1), (3, 74, 3, 0)],
    )


def test_prefix_is_extended_while_savings_exceed_cost():
    assert choose_prefix_matches(np.full(100, 9), 76, 6) == 6
    assert choose_prefix_matches(np.array([2] * 27 + [10**6] * 73), 76, 6) == 3
    assert choose_prefix_matches(np.array([2] * 25 + [10**6] * 75), 76, 6) == 1


def test_null_and_duplicate_ids(spark):
    rows = [
        (5, "a b"),
        (5, "a b"),
        (None, "A  b"),
        (7, "c"),
        (7, "d"),
        (6, "d"),
        (None, "e"),
        (None, "e"),
    ]
    rows += [(8, None), (8, None), (9, ""), (None, None)]
    assert_same_rows(run_near_duplicate_groups(spark, rows), expected_groups(rows))
    expected_rows = [
        (5, "a b"),
        (7, "c"),
        (6, "d"),
        (None, "e"),
        (8, None),
        (8, None),
        (9, ""),
        (None, None),
    ]
    assert_same_rows(
        drop_near_duplicates(documents(spark, rows)),
        [(*row, None, *CONFLICTING_COLUMNS) for row in expected_rows],
    )


def test_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_near_duplicate_report_on_sample_tables(spark, sample_tables):
    report_df = near_duplicate_links(spark, sample_tables)
    expected = expected_groups(
        collect_rows(
            read_table(spark, sample_tables, "documents").select("doc_id", "text")
        )
    )
    assert (
        format_schema(report_df)
        == "doc_id bigint, n_shingles bigint, component_id bigint, n_links bigint"
    )
    assert any(n_links for *_, n_links in expected)
    assert_same_rows(report_df, expected)
