import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from postsieve.functions.chance import draw
from postsieve.llm.mixing import MixConfig, letter_ratio, mix_documents, plan_mix
from postsieve.llm.queries import MIX_CONFIG, read_table, source_mix
from tests.compare import assert_same_rows, collect_rows, format_schema
from tests.llm.brute_force import split_words
from tests.llm.corpora import CONFLICTING_COLUMNS, EDGE_CASE_TEXTS, documents


def generate_skewed_corpus(seed=1):
    """Generate a corpus in which one source holds about half of the rows.

    The source names also test sort order: UTF-16 would sort the emoji before the full-width letter.
    """
    rng = random.Random(seed)
    sources = ["hot"] * 8 + ["", "B", "a", "src10", "src2", "ｚ", "😀", None]
    rows = [
        (n, "w " * rng.choice([1, 5, 5, 30, 200]), rng.choice(sources))
        for n in range(600)
    ]
    return (
        rows
        + [(-1 - n, text, "odd") for n, text in enumerate(EDGE_CASE_TEXTS)]
        + [(900, None, "wordless")]
    )


def expected_targets(sizes, config):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = config.weights
    weights = (
        weights
        if isinstance(weights, dict)
        else {s: weights[n % len(weights)] for n, s in enumerate(sorted_sources)}
    )
    targets, remaining = dict.fromkeys(sizes, 0), config.budget * sum(sizes.values())
    active_sources = [source for source in sizes if weights.get(source)]
    while active_sources:
        targets |= {
            source: remaining * weights[source] / sum(map(weights.get, active_sources))
            for source in active_sources
        }
        capped = {
            s: config.max_epochs * sizes[s]
            for s in active_sources
            if targets[s] > config.max_epochs * sizes[s]
        }
        targets, remaining = targets | capped, remaining - sum(capped.values())
        active_sources = [
            source for source in active_sources if capped and source not in capped
        ]
    return targets


def assert_plan_matches_recipe(plan_df, rows, config):
    source_by_id = {doc_id: source for doc_id, _, source in rows}
    sizes = Counter()
    rows_by_source = defaultdict(list)
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    assert_same_rows(
        plan_df.select("doc_id", "size"),
        [(doc_id, len(split_words(text))) for doc_id, text, _ in rows],
    )
    for row in plan_df.collect():
        rows_by_source[source_by_id[row.doc_id]].append(row)
    for source, target in expected_targets(sizes, config).items():
        source_rows, epochs = rows_by_source[source], target // max(sizes[source], 1)
        assert all(
            row.source_size == sizes[source] and row.target == pytest.approx(target)
            for row in source_rows
        )
        assert all(
            row.taken == row.size * row.copies and row.copies <= config.max_epochs
            for row in source_rows
        )
        assert all(
            row.copies in ((epochs, epochs + 1) if row.size else (0,))
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2 + 1e-6
        )


@pytest.mark.parametrize(
    "recipe",
    [
        MIX_CONFIG,
        MixConfig((1,), 0.1),
        MixConfig((5, 0), 9, 3),
        MixConfig({"hot": 1, None: 0.5, "a": 0.01, "absent": 7}, 1.2, 4),
    ],
)
def test_each_source_is_within_half_a_document_of_target(spark, recipe):
    assert_plan_matches_recipe(
        plan_mix(
            documents(spark, generate_skewed_corpus()),
            recipe,
            letter_ratio(F.col("text")),
        ),
        generate_skewed_corpus(),
        recipe,
    )


def test_mix_depends_on_seed_but_not_partitioning(spark, request):
    baseline = collect_rows(
        plan_mix(documents(spark, generate_skewed_corpus()), MIX_CONFIG)
    )
    assert sorted(
        collect_rows(
            plan_mix(
                documents(spark, generate_skewed_corpus()),
                MixConfig((3, 1, 2), 1.5, seed=1),
            )
        )
    ) != sorted(baseline)
    request.getfixturevalue("as_if_large")
    assert_same_rows(
        plan_mix(
            documents(spark, generate_skewed_corpus()[::-1]).repartition(5), MIX_CONFIG
        ),
        baseline,
    )


def test_samples_documents_in_proportion_to_quality(spark):
    docs_df = spark.range(60_000).select(
        F.col("id").alias("doc_id"),
        F.lit("w").alias("text"),
        F.lit("s").alias("source"),
    )
    quality = F.lit([1.0, 3.0, float("nan"), None, 0.0, -2.0])[
        (F.col("doc_id") % 6).cast("int")
    ]
    plan_df = plan_mix(docs_df, MixConfig((1,), budget=0.02), quality)
    sampled_sizes = dict(plan_df.groupBy(F.col("doc_id") % 6).sum("taken").collect())
    assert (
        sampled_sizes[0] + sampled_sizes[1] == 1200
        and 2.4 < sampled_sizes[1] / sampled_sizes[0] < 3.4
    )


def test_treats_duplicate_rows_and_null_ids_as_separate_documents(spark):
    plan_df = plan_mix(
        documents(spark, [(1, "a b", "s")] * 50 + [(None, "a b", "s")] * 50),
        MixConfig((1,), 1.3),
    )
    assert Counter(row.copies for row in plan_df.collect()) == {1: 70, 2: 30}


def test_mixed_rows_match_plan(spark):
    docs_df = documents(spark, generate_skewed_corpus())
    copies = dict(
        collect_rows(plan_mix(docs_df, MIX_CONFIG).select("doc_id", "copies"))
    )
    expected = [
        (*row, *CONFLICTING_COLUMNS)
        for row in generate_skewed_corpus()
        for _ in range(copies[row[0]])
    ]
    assert_same_rows(mix_documents(docs_df, MIX_CONFIG), expected)


def test_empty_input_and_null_text(spark):
    assert mix_documents(documents(spark, []), MIX_CONFIG).collect() == []
    assert_same_rows(
        plan_mix(documents(spark, [(None, None, None)]), MIX_CONFIG),
        [(None, 0, 0, 0.0, 0, 0)],
    )


def test_source_mix_report_on_sample_tables(spark, sample_tables):
    report_df = source_mix(spark, sample_tables)
    assert format_schema(report_df).startswith(
        "doc_id bigint, size bigint, source_size bigint, target double, taken bigint"
    )
    assert_plan_matches_recipe(
        report_df,
        collect_rows(
            read_table(spark, sample_tables, "documents")["doc_id", "text", "source"]
        ),
        MIX_CONFIG,
    )


def test_samples_documents_with_smallest_exponential_keys(spark):
    rows = generate_skewed_corpus(seed=4)
    copies = {}
    sizes = Counter()
    docs_df = documents(spark, rows)
    random_bits = dict(
        docs_df.select(
            "doc_id", draw(F.xxhash64("doc_id", "text"), MIX_CONFIG.seed, "mix")
        ).collect()
    )
    keys = {
        n: -math.log(((random_bits[n] % 2**64 >> 11) + 1) / 2**53) / (1 + n % 5)
        for n in random_bits
    }
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    for source, target in expected_targets(sizes, MIX_CONFIG).items():
        epochs, remaining = divmod(target, max(sizes[source], 1))
        for _, doc_id, size in sorted(
            (keys[n], n, len(split_words(text)))
            for n, text, doc_source in rows
            if doc_source == source
        ):
            copies[doc_id], remaining = (epochs + (size / 2 <= remaining)) * (
                size > 0
            ), remaining - size
    plan_df = plan_mix(docs_df, MIX_CONFIG, 1 + F.pmod("doc_id", F.lit(5)))
    assert_same_rows(plan_df.select("doc_id", "copies"), copies.items())
