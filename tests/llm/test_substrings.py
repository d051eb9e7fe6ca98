import random
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from postsieve.llm import chunks
from postsieve.llm.kernels.arrays import mix
from postsieve.llm.kernels.recompression import iter_window_cores
from postsieve.llm.queries import read_table, repeated_passages
from postsieve.llm.substrings import remove_repeated_passages
from tests.compare import assert_same_rows, collect_rows, format_schema
from tests.llm.brute_force import without_repeats, split_words
from tests.llm.corpora import documents, generate_near_duplicate_corpus, generate_text
from tests.llm.test_ngram_join import expected_groups, run_near_duplicate_groups


def get_window_cores(words, width, min_core):
    hashes = mix(np.array(words, np.uint64) + np.uint64(1))
    starts = np.arange(max(len(words) - width + 1, 0))
    records = [
        record
        for level in iter_window_cores(hashes, starts, width, min_core)
        for record in zip(*level)
    ]
    return sorted(
        (first_start + offset, core_id)
        for core_id, first_start, n_windows in records
        for offset in range(n_windows)
    ), len(records)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.lists(st.integers(0, 2), min_size=1, max_size=9), st.integers(1, 12)
        ),
        max_size=25,
    ),
    st.integers(1, 24),
    st.integers(1, 8),
)
def test_equal_windows_have_equal_cores_regardless_of_context(
    repeated_segments, width, min_core
):
    words = [
        word
        for segment, repeats in repeated_segments + repeated_segments[::-2]
        for word in segment * repeats
    ]
    cores = get_window_cores(words, width, min_core)[0]
    core_ids_by_window = defaultdict(set)
    assert [start for start, _ in cores] == list(range(len(words) - width + 1))
    for start, core_id in cores:
        core_ids_by_window[tuple(words[start : start + width])].add(core_id)
    assert all(len(core_ids) == 1 for core_ids in core_ids_by_window.values())


def test_only_overlapping_windows_share_a_core_in_random_text():
    cores, n_records = get_window_cores(
        random.Random(1).choices(range(10**6), k=20_000), 20, 6
    )
    assert len({core_id for _, core_id in cores}) <= n_records < len(cores) / 2
    last_seen = {core_id: start for start, core_id in cores}
    assert all(last_seen[core_id] - start < 20 for start, core_id in cores)


@pytest.mark.parametrize(
    "window, min_core", [(20, 6), (20, 1), (3, 6), (1, 1), (50, 12)]
)
def test_passage_removal_matches_brute_force(spark, finely_divided, window, min_core):
    rng = random.Random(window)
    periodic_texts = [
        "ha " * 300,
        "x y " * 90,
        "ha " * 19,
        "ha " * 20 + "ho",
        " ".join(rng.choices("ab", k=4000)),
    ]
    rows = (
        generate_near_duplicate_corpus()
        + list(enumerate(periodic_texts, 2**62))
        + [(-(2**63), generate_text(rng, 120_000)), (None, "x y " * 40)]
    )
    deduplicated_df = remove_repeated_passages(documents(spark, rows), window, min_core)
    assert_same_rows(deduplicated_df.drop("removed"), without_repeats(rows, window))


def test_long_repeat_is_verified_with_far_fewer_records_than_words(spark, monkeypatch):
    passage = generate_text(random.Random(8), 5000, 10**6)
    original_ask = chunks.ask
    record_count = spark.sparkContext.accumulator(0)

    def counting_ask(build_requests, *routing_args):
        def build_and_count_requests(*args):
            record_count.add(len(requests := build_requests(*args)))
            return requests

        return original_ask(build_and_count_requests, *routing_args)

    def count_records(n_copies):
        rows, record_count.value = [
            (n, f"opening{n} {passage} closing{n}") for n in range(n_copies)
        ], 0
        assert_same_rows(
            remove_repeated_passages(documents(spark, rows)).drop("removed"),
            without_repeats(rows, 20),
        )
        return record_count.value

    monkeypatch.setattr(chunks, "ask", counting_ask)
    assert 0 < count_records(21) - count_records(1) < 20 * 5000 / 10


def test_two_hop_routing_preserves_results(spark, finely_divided, monkeypatch):
    monkeypatch.setattr(chunks, "LEAST_TEXT_PER_PARCEL", 10**6)
    rows = generate_near_duplicate_corpus(originals=40)
    docs = documents(spark, rows)
    assert chunks.Chunks.of(docs).fan > 2
    assert_same_rows(
        remove_repeated_passages(docs).drop("removed"), without_repeats(rows, 20)
    )
    assert_same_rows(run_near_duplicate_groups(spark, rows), expected_groups(rows))


def test_removed_ranges_match_removed_words(spark):
    text_by_id = dict(generate_near_duplicate_corpus())
    for row in remove_repeated_passages(documents(spark, text_by_id.items())).collect():
        removed_positions = [
            pos for start, end in row.removed for pos in range(start, end)
        ]
        assert (
            removed_positions == sorted(set(removed_positions))
            and len(removed_positions) == row.n_removed
        )
        assert [
            word
            for pos, word in enumerate(split_words(text_by_id[row.doc_id]))
            if pos not in removed_positions
        ] == split_words(row.text)


def test_window_never_spans_two_documents(spark):
    rows = [(1, "a b"), (2, "c d"), (3, "a b c d")] + [(n, "b c") for n in range(4, 60)]
    assert {
        row.n_removed
        for row in remove_repeated_passages(documents(spark, rows), 3).collect()
    } == {0}


def test_duplicate_doc_ids_keep_one_copy_of_passage(spark):
    rows = [(1, "a b c")] * 3 + [
        (2, "d e f x"),
        (2, "d e f y"),
        (None, "a b c"),
        (None, None),
    ]
    removed_counts_df = remove_repeated_passages(documents(spark, rows), 3).select(
        "doc_id", "n_removed"
    )
    assert_same_rows(
        removed_counts_df,
        [(1, 0), (1, 3), (1, 3), (2, 0), (2, 3), (None, 3), (None, 0)],
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []


def test_report_on_sample_tables_shuffles_texts_once(spark, sample_tables):
    rows = collect_rows(
        read_table(spark, sample_tables, "documents").select("doc_id", "text")
    )
    report = repeated_passages(spark, sample_tables)
    assert (
        format_schema(report)
        == "doc_id bigint, n_words bigint, n_removed bigint, kept_sha256 string"
    )
    assert_same_rows(
        report,
        [
            (*row[:3], sha256(row[3].encode()).hexdigest())
            for row in without_repeats(rows, 20)
        ],
    )
    final_plan, _ = (
        report._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")
    )
    assert final_plan.count("FileScan") == 1
