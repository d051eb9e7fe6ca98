"""Word vectors from random indexing (Kanerva, Kristofersson and Holst, 2000), and per-text pooling.

Words are hashed into a configurable number of slots, so the table size is independent of the vocabulary. A rare word's
slot carries little signal, so each word also has a *shape* (case, length, suffix) with separate slots and vectors.
"""

import string

import numpy as np
import pyarrow as pa

from postsieve.llm.kernels.arrays import GOLDEN_RATIO_64, changes, mix
from postsieve.llm.kernels.words import Words, iter_text_slices

WORD_SLOTS = 1 << 15
SHAPE_SLOTS = 1 << 12
DIMENSIONS = 48
# Per text: mean and standard deviation of its word vectors and shape vectors, log word count, and the ratios of
# distinct unigrams and bigrams.
NUM_FEATURES = 4 * DIMENSIONS + 3
# The table is split into this many bands for aggregation.
NUM_BANDS = 16
_NUM_NONZEROS = 2

_WORD_BYTES = (
    string.ascii_lowercase + string.ascii_uppercase + string.digits
).encode() + bytes(range(128, 256))
_BYTE_CLASS_TABLE = bytes.maketrans(
    _WORD_BYTES, b"a" * 26 + b"A" * 26 + b"0" * 10 + b"a" * 128
)


def _slots(words, hashes, word_slots):
    """Return the word slot and the shape slot of each word."""
    byte_classes = np.frombuffer(words.data.translate(_BYTE_CLASS_TABLE), np.uint8)
    lengths = words.ends - words.starts
    shapes = 2 * np.minimum(lengths // 2, 8) + changes(hashes, words.text_numbers())
    for positions in (
        words.starts,
        np.maximum(words.ends - 2, words.starts),
        words.ends - 1,
    ):
        shapes = shapes << 8 | byte_classes[positions]
    shape_slots = mix(shapes.view(np.uint64)).view(np.int64) & SHAPE_SLOTS - 1
    return hashes.view(np.int64) & word_slots - 1, word_slots + shape_slots


def sum_contexts(batches, seed, word_slots):
    """Sum the index vectors of each slot's adjacent words in these texts, and yield the sums with one row per band.

    An index vector is sparse, with a few entries of 1 or -1. Each slot has one as a left neighbour and another as a
    right neighbour.
    """
    n_slots = word_slots + SHAPE_SLOTS
    rng = np.random.default_rng(seed)
    shape = (2, _NUM_NONZEROS, n_slots)
    nonzero_dims = rng.integers(0, DIMENSIONS, shape, np.uint8)
    signs = rng.choice(np.int8([-1, 1]), shape)
    sums = np.zeros(n_slots * DIMENSIONS, np.int64)
    for batch in batches:
        for text_slice in iter_text_slices(batch["text"]):
            words = Words(batch["text"][text_slice])
            bigram_starts = np.flatnonzero(np.diff(words.text_numbers()) == 0)
            for slots in _slots(words, words.hashes(), word_slots):
                pair = slots[bigram_starts], slots[bigram_starts + 1]
                for side in (0, 1):
                    row_offsets = pair[side] * DIMENSIONS
                    neighbours = pair[1 - side]
                    for dim, sign in zip(nonzero_dims[side], signs[side]):
                        np.add.at(
                            sums,
                            row_offsets + dim[neighbours],
                            sign[neighbours].astype(np.int64),
                        )
    if sums.any():
        bands = [
            band.astype(np.min_scalar_type(-np.abs(band).max() - 1)).tobytes()
            for band in np.split(sums, NUM_BANDS)
        ]
        yield pa.record_batch({"band": np.arange(NUM_BANDS), "sums": bands})


def decode_band(packed, n_slots):
    """Decode a band to int64. Bands are serialized with the narrowest integer type that fits their values."""
    return np.frombuffer(
        packed, f"i{len(packed) * NUM_BANDS // (n_slots * DIMENSIONS)}"
    ).astype(np.int64)


def pool_word_vectors(texts, vectors):
    """Return a row of `NUM_FEATURES` features for each text. Texts without words get all zeros."""
    features = np.zeros((len(texts), NUM_FEATURES), np.float32)
    n_slots = len(vectors)
    word_slots = len(vectors) - SHAPE_SLOTS
    for text_slice in iter_text_slices(texts):
        words = Words(texts[text_slice])
        hashes, text_ids, rows = (
            words.hashes(),
            words.text_numbers(),
            features[text_slice],
        )
        slot_keys = np.sort(
            np.concatenate(
                [
                    text_ids * n_slots + slots
                    for slots in _slots(words, hashes, word_slots)
                ]
            )
        )
        group_starts = np.flatnonzero(changes(slot_keys))
        group_text_ids, slots = np.divmod(slot_keys[group_starts], n_slots)
        weights = (
            np.diff(group_starts, append=len(slot_keys)) / words.counts[group_text_ids]
        ).astype(np.float32)
        moments = np.zeros((2 * len(rows), 2, DIMENSIONS), np.float32)
        offsets = np.searchsorted(
            2 * group_text_ids + (slots >= word_slots), np.arange(len(moments) + 1)
        ).tolist()
        for moment, start, stop in zip(moments, offsets, offsets[1:]):
            slot_vectors = vectors.take(slots[start:stop], axis=0)
            moment[0] = weights[start:stop] @ slot_vectors
            slot_vectors -= moment[0]
            moment[1] = weights[start:stop] @ np.square(slot_vectors, out=slot_vectors)
        moments[:, 1] **= 0.5
        rows[:, :-3], rows[:, -3] = moments.reshape(len(rows), -1), np.log1p(
            words.counts
        )
        bigrams = mix(
            hashes + np.roll(hashes, 1) * GOLDEN_RATIO_64 * ~changes(text_ids)
        )
        for column, tokens in ((-2, hashes), (-1, bigrams)):
            keys = np.sort(text_ids << 40 | (tokens >> np.uint64(24)).view(np.int64))
            rows[:, column] = np.bincount(
                keys[changes(keys)] >> 40, minlength=len(rows)
            ) / np.maximum(words.counts, 1)
    return features
