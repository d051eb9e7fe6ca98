"""Test that sequence packing preserves every token, respects capacity and uses a near-minimal number of sequences."""

import random
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from tokenizers import Tokenizer

from postsieve.llm.kernels import packing_plan
from postsieve.llm.kernels.packing_plan import count_sequences, plan_layouts
from postsieve.llm.packing import (
    split_into_pieces,
    build_model_inputs,
    pack_pieces,
    assemble_sequences,
)
from postsieve.llm.queries import BYTE_TOKENIZER, packed_pieces
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import (
    documents,
    generate_near_duplicate_corpus,
    with_conflicting_columns,
)

SHARES = 1 / 8, 1 / 4


def expected_pieces(rows, tokenizer_folder, capacity):
    tokenizer = Tokenizer.from_file(f"{tokenizer_folder}/{BYTE_TOKENIZER}")
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        ends = range(len(ids), 0, -capacity)[::-1]
        for piece_index, (start, end) in enumerate(zip([0, *ends], ends)):
            yield doc_id, piece_index, start, end - start, ids[start:end].tobytes()


def validate_and_count_sequences(placements, capacity):
    """Assert that the (sequence_id, offset, length) placements are contiguous and fit; return the sequence count."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id] <= capacity - length
        sequence_lengths[sequence_id] += length
    assert list(sequence_lengths) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


def pack_sequential_best_fit(lengths, capacity):
    free_capacities = []
    for length in sorted(lengths, reverse=True):
        best_fit = min(
            (free for free in free_capacities if free >= length), default=capacity
        )
        if best_fit < capacity:
            free_capacities.remove(best_fit)
        free_capacities.append(best_fit - length)
    return sorted(free_capacities)


def test_sequences_preserve_all_tokens_of_edge_case_documents(
    spark, as_if_large, byte_tokenizer, tokenizer_folder
):
    rows = generate_near_duplicate_corpus(originals=8) + [
        (None, "no id"),
        (7000, "a<|endoftext|>b"),
        (7001, " a" * 63),
        (7002, " a" * 64),
    ]
    rows += [(7003, "a repeated row")] * 90
    packed_df = pack_pieces(
        split_into_pieces(
            documents(spark, rows), byte_tokenizer, end_id=0, capacity=64
        ),
        capacity=64,
    )
    expected = list(expected_pieces(rows, tokenizer_folder, 64))
    assert_same_rows(packed_df.drop("sequence_id", "offset"), expected)
    validate_and_count_sequences(
        collect_rows(packed_df.select("sequence_id", "offset", "length")), 64
    )

    unpacked = Counter()
    for _, n_tokens, tokens, pieces in assemble_sequences(packed_df).collect():
        assert len(tokens) == 4 * n_tokens
        unpacked.update(
            (*p[2:], p.length, bytes(tokens[4 * p.offset :][: 4 * p.length]))
            for p in pieces
        )
    assert unpacked == Counter(expected)


def test_model_inputs_preserve_piece_boundaries(
    spark, byte_tokenizer, tokenizer_folder
):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, " a" * 40),
        (4, "été " * 3),
        (4, "été " * 3),
    ]
    sequences_df = assemble_sequences(
        pack_pieces(
            split_into_pieces(documents(spark, rows), byte_tokenizer, 0, 16), 16
        )
    )
    unpacked = []
    for row in build_model_inputs(sequences_df, pad_id=50256, capacity=16).collect():
        ids, segments, positions = np.array(
            [row.input_ids, row.segment_ids, row.position_ids]
        )
        assert list(zip(ids, segments, positions))[row.n_tokens :] == [
            (50256, 0, 0)
        ] * (16 - row.n_tokens)
        for segment_id, piece in enumerate(row.pieces, 1):
            assert positions[segments == segment_id].tolist() == list(
                range(piece.length)
            )
            unpacked.append(
                (
                    *piece[2:],
                    piece.length,
                    ids[segments == segment_id].astype("<u4").tobytes(),
                )
            )
    assert Counter(unpacked) == Counter(expected_pieces(rows, tokenizer_folder, 16))
    with pytest.raises(SparkRuntimeException, match="more than 15 tokens"):
        build_model_inputs(sequences_df, pad_id=0, capacity=15).collect()


def test_packing_report_on_sample_tables(spark, sample_tables, tokenizer_folder):
    table = pq.read_table(f"{sample_tables}/documents.parquet")
    rows = zip(table["doc_id"].to_pylist(), table["text"].to_pylist())
    expected = [
        (*piece, crc32(tokens))
        for *piece, tokens in expected_pieces(rows, tokenizer_folder, 2048)
    ]
    packed_df = packed_pieces(spark, sample_tables)
    assert_same_rows(packed_df.drop("sequence_id", "offset"), expected)
    n_sequences = validate_and_count_sequences(
        collect_rows(packed_df.select("sequence_id", "offset", "length")), 2048
    )
    assert n_sequences <= sum(piece[3] for piece in expected) / 2048 + 2


def test_placement_is_independent_of_partitioning_and_extra_columns(spark):
    rng = random.Random(1)
    pieces_df = spark.createDataFrame(
        [(n, rng.randint(1, 20)) for n in range(500)], "doc_id bigint, length int"
    )
    baseline_df = pack_pieces(pieces_df, 20, identity=["doc_id"])
    wide_df = with_conflicting_columns(baseline_df).repartition(7)
    repacked_df = pack_pieces(wide_df, 20, identity=["doc_id"])
    assert sorted(repacked_df.columns) == sorted(wide_df.columns)
    assert_same_rows(repacked_df.select(baseline_df.columns), collect_rows(baseline_df))


def test_empty_input_produces_no_sequences(spark, byte_tokenizer):
    assert (
        assemble_sequences(
            pack_pieces(
                split_into_pieces(documents(spark, []), byte_tokenizer, end_id=0)
            )
        ).count()
        == 0
    )


def test_rejects_invalid_piece_lengths(spark):
    pieces_df = spark.createDataFrame(
        [(1, 0, n) for n in (None, 0, 5, 11)], "doc_id bigint, piece int, length int"
    )
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(pieces_df, capacity=10)


@settings(deadline=None)
@given(
    st.integers(1, 60),
    st.lists(st.tuples(st.integers(0, 59), st.integers(1, 40))),
    st.integers(1, 9),
)
def test_assigns_each_piece_a_slot_of_matching_length(capacity, counts, groups):
    histogram = {length % capacity + 1: n_pieces for length, n_pieces in counts}
    layouts = plan_layouts(histogram, capacity, groups, SHARES)
    lengths = sorted(Counter(histogram).elements())
    slots = packing_plan.assign_slots(
        np.arange(len(lengths)), *packing_plan.build_slot_runs(layouts)
    ).to_pylist()
    placements = [(*slot.values(), length) for slot, length in zip(slots, lengths)]
    assert validate_and_count_sequences(placements, capacity) == count_sequences(
        layouts
    )


@given(st.lists(st.integers(1, 30), max_size=80))
def test_histogram_best_fit_matches_sequential_best_fit(lengths):
    layouts = packing_plan.best_fit_decreasing([], Counter(lengths), 30)
    assert [
        layout.room for layout in layouts for _ in range(layout.repeats)
    ] == pack_sequential_best_fit(lengths, 30)


def test_rounds_lengths_up_within_equal_size_groups():
    sizes, demands = packing_plan.round_up_lengths({9: 1, 8: 2, 7: 1, 5: 4}, groups=4)
    assert (sizes.tolist(), demands.tolist()) == ([5, 8, 9], [4, 2, 2])


def test_plan_is_optimal_on_best_fit_worst_case():
    histogram = {51: 600, 27: 600, 26: 600, 23: 1200}
    assert count_sequences(packing_plan.best_fit_decreasing([], histogram, 100)) == 1100
    assert count_sequences(plan_layouts(histogram, 100, 20, SHARES)) == 900


def test_plan_for_trillion_pieces_is_compact_and_near_optimal():
    lengths = (
        np.clip(np.random.default_rng(0).lognormal(6.3, 0.7, 10**5), 1, 2048)
        .astype(int)
        .tolist()
    )
    layouts = plan_layouts(
        {length: n * 10**7 for length, n in Counter(lengths).items()}, 2048, 64, SHARES
    )
    assert (
        len(layouts) < 3 * 2048
        and count_sequences(layouts) < 1.002 * 10**7 * sum(lengths) / 2048
    )
