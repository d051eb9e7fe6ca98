"""Pack documents into as few training sequences as possible, splitting only those that exceed the sequence length.

Spark computes a histogram of piece lengths, from which a bin-packing plan is built by linear grouping: large lengths
are rounded up within equal-sized groups, the bin configurations of these few sizes are optimized, the actual lengths
are substituted back, and small pieces are added by best fit. Spark then ranks the pieces by length, and each rank maps
to a slot. A single plan covers the whole corpus, so no space is wasted at partition boundaries, and the size of the
plan is bounded by the capacity.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postsieve.llm.bpe import BpeTokenizer
from postsieve.llm.kernels.arrays import to_list_array, concat_ranges
from postsieve.llm.kernels.bpe import SLICE_BYTES, Encoder
from postsieve.llm.kernels.packing_plan import (
    assign_slots,
    plan_layouts,
    build_slot_runs,
)
from postsieve.llm.kernels.words import split_bytes, texts_to_bytes, iter_text_slices
from postsieve.llm.staging import write_to_staging
from postsieve.operators.ordering import add_row_numbers
from postsieve.operators.spreading import shrink_and_repartition_texts

DEFAULT_SEQUENCE_LENGTH = 2048
_PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, tokens binary"


def split_into_pieces(
    docs: DataFrame,
    tokenizer: BpeTokenizer,
    end_id: int,
    capacity: int = DEFAULT_SEQUENCE_LENGTH,
) -> DataFrame:
    """Tokenize documents and split them into pieces of at most `capacity` tokens.

    Returns doc_id, piece (zero-based), start, length and `tokens` (little-endian uint32) for each piece.

    `end_id` is appended to every document, so a null or empty text is one token. A document longer than `capacity` is
    split into pieces of that length, except that the first may be shorter; it is encoded whole, using about 30 times
    its size in memory. Every row is a document, even if its doc_id is duplicated or null. Other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    vocabulary = tokenizer.vocabulary

    def encode_and_split(batches):
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"], SLICE_BYTES):
                ids, offsets = Encoder.of(vocabulary).encode(batch["text"][row_slice])
                tokens = np.insert(ids, offsets[1:], end_id).astype("<u4")
                doc_lengths = np.diff(offsets).astype(np.int64) + 1
                piece_counts = -(-doc_lengths // capacity)
                doc_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
                piece_indices = concat_ranges(0, piece_counts)
                ends = (
                    doc_lengths[doc_indices]
                    - (piece_counts[doc_indices] - 1 - piece_indices) * capacity
                )
                lengths = np.minimum(ends, capacity)
                piece_tokens = split_bytes(
                    tokens.tobytes(), tokens.itemsize * np.append(0, np.cumsum(lengths))
                ).cast(pa.binary())
                columns = (
                    batch["doc_id"][row_slice].take(doc_indices),
                    piece_indices.astype(np.int32),
                    ends - lengths,
                    lengths,
                    piece_tokens,
                )
                yield pa.record_batch(
                    list(columns),
                    names=["doc_id", "piece", "start", "length", "tokens"],
                )

    texts = shrink_and_repartition_texts(
        docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    )
    return texts.mapInArrow(encode_and_split, _PIECE_SCHEMA)


def pack_pieces(
    pieces: DataFrame,
    capacity: int = DEFAULT_SEQUENCE_LENGTH,
    max_groups: int = 64,
    small_fractions: Sequence[float] = (1 / 8, 1 / 4),
    identity: Sequence[str] = ("doc_id", "piece"),
) -> DataFrame:
    """Assign each piece a `sequence_id` and `offset`. Raises ValueError unless every `length` is from 1 to `capacity`.

    Sequences are numbered from 0 and filled contiguously from offset 0. Large pieces are rounded to at most
    `max_groups` sizes. A piece counts as small up to a given fraction of the capacity; a plan is built for each value
    in `small_fractions`, and the best is used.

    Pieces of equal length are assigned to slots in the order of a hash of the `identity` columns, so adjacent documents
    are not packed together and the result does not depend on partitioning. Rows with the same length and identity are
    interchangeable. All rows and other columns are preserved, and empty input produces no sequences.
    """
    row_id_col = "_" + max(pieces.columns, key=len)
    staged_pieces = write_to_staging(
        pieces.drop("sequence_id", "offset").withColumn(
            row_id_col, F.monotonically_increasing_id()
        )
    )
    length = F.when(
        F.col("length").between(1, capacity), F.col("length").cast("bigint")
    ).alias("length")
    histogram = dict(staged_pieces.groupBy(length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces do not have a length from 1 to {capacity}"
        )
    layouts = plan_layouts(histogram, capacity, max_groups, small_fractions)
    slot_runs = pieces.sparkSession.sparkContext.broadcast(build_slot_runs(layouts))

    @F.arrow_udf("sequence_id bigint, offset bigint")
    def lookup_slots(ranks: pa.Array) -> pa.Array:
        return assign_slots(ranks.to_numpy(), *slot_runs.value)

    sort_keys = staged_pieces.select(
        length, F.xxhash64(*identity).alias("draw"), row_id_col
    )
    ranked, _ = add_row_numbers(sort_keys, sort_keys.columns, "rank")
    assignments = ranked.select(row_id_col, lookup_slots("rank").alias("seat")).select(
        row_id_col, "seat.*"
    )
    return staged_pieces.join(assignments.hint("merge"), row_id_col).drop(row_id_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return n_tokens, the concatenated unpadded `tokens`, and `pieces` (for attention masks) per sequence_id."""
    piece_metadata = F.struct("offset", "length", "doc_id", "piece", "start")
    sorted_parts = F.sort_array(
        F.collect_list(F.struct(piece_metadata.alias("seat"), "tokens"))
    )
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_parts.alias("parts")
    )
    tokens = F.aggregate(
        "parts.tokens", F.lit(b""), lambda acc, part: F.concat(acc, part)
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        tokens.alias("tokens"),
        F.col("parts.seat").alias("pieces"),
    )


def build_model_inputs(
    sequences: DataFrame, pad_id: int, capacity: int = DEFAULT_SEQUENCE_LENGTH
) -> DataFrame:
    """Convert `assemble_sequences` output to model inputs, replacing `tokens` with three arrays of `capacity` integers.

    `input_ids` are padded with `pad_id`. `segment_ids` number the pieces of a sequence from 1, so that attention and
    loss can be restricted to each piece, and `position_ids` restart at 0 in every piece. Both are padded with 0. A
    sequence longer than `capacity` raises an error. No shuffle is needed, and other columns are preserved.
    """

    @F.arrow_udf("array<int>")
    def unpack_token_ids(tokens: pa.Array) -> pa.Array:
        data, offsets = texts_to_bytes(tokens)
        ids = np.frombuffer(data, "<i4")
        return to_list_array(ids, offsets // ids.itemsize)

    def pad(values: Column, pad_value: int) -> Column:
        return F.concat(
            values, F.array_repeat(F.lit(pad_value), pad_length.cast("int"))
        )

    too_long_error = F.raise_error(
        F.format_string(f"sequence %d has more than {capacity} tokens", "sequence_id")
    )
    pad_length = F.when(
        F.col("n_tokens") <= capacity, capacity - F.col("n_tokens")
    ).otherwise(too_long_error)
    lengths = F.col("pieces.length").cast("array<int>")
    segment_ids = F.flatten(
        F.transform(lengths, lambda length, index: F.array_repeat(index + 1, length))
    )
    position_ids = F.flatten(
        F.transform(lengths, lambda length: F.sequence(F.lit(0), length - 1))
    )
    mask_cols = {
        "segment_ids": pad(segment_ids, 0),
        "position_ids": pad(position_ids, 0),
    }
    return sequences.withColumns(
        {"input_ids": pad(unpack_token_ids("tokens"), pad_id), **mask_cols}
    ).drop("tokens")
