"""Vectorized word splitting and hashing, operating directly on the UTF-8 bytes of a batch of texts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from postsieve.llm.kernels.arrays import (
    GOLDEN_RATIO_64,
    sizes_to_offsets,
    mix,
    concat_ranges,
    iter_slices,
)

# Lookup tables that map each byte value to whether it is part of a word.
NON_SPACE_TABLE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
ALPHANUMERIC_TABLE = bytes(byte >= 0x80 or chr(byte).isalnum() for byte in range(256))

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def iter_text_slices(texts, target_bytes=1 << 19):
    """Yield slices of a text column, each covering about `target_bytes` bytes."""
    return iter_slices(pc.binary_length(texts).fill_null(0).to_numpy(), target_bytes)


def texts_to_bytes(texts):
    """Return the concatenated bytes of the texts and their offsets. Null texts are treated as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        bytes(memoryview(data or b"")[offsets[0] : offsets[-1]]),
        offsets - offsets[0],
    )


def split_bytes(data, offsets):
    """Return the byte ranges between consecutive offsets as a zero-copy Arrow array."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def hash_bytes(data, starts, ends):
    """Compute a 64-bit hash of each full byte range of `data`, reading it in 8-byte blocks."""
    blocks = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))

    def hash_blocks(positions, remaining, salt):
        return mix(
            mix(blocks[positions] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)])
            + salt.view(np.uint64) * GOLDEN_RATIO_64
        )

    lengths = ends - starts
    hashes = hash_blocks(starts, lengths, lengths)
    long_indices = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_indices] - 1) // 8
    block_offsets = 8 * concat_ranges(1, tail_counts)
    range_indices = np.repeat(long_indices, tail_counts)
    tail_hashes = hash_blocks(
        starts[range_indices] + block_offsets,
        lengths[range_indices] - block_offsets,
        -block_offsets,
    )
    hashes[long_indices] += np.add.reduceat(
        tail_hashes, sizes_to_offsets(tail_counts)[:-1]
    )
    return hashes


class Words:
    """Word offsets for a batch of texts.

    Word i is data[starts[i]:ends[i]], and text t contains the words from bounds[t] up to bounds[t + 1].
    """

    def __init__(self, texts, word_byte_table=NON_SPACE_TABLE, fold_ascii_case=False):
        data, offsets = texts_to_bytes(texts)
        self.data = data.lower() if fold_ascii_case else data
        is_word_byte = np.frombuffer(data.translate(word_byte_table), bool)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = is_word_byte[1:] != is_word_byte[:-1]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        start_indices = np.flatnonzero(is_word_byte[boundaries[:-1]])
        self.starts = boundaries[start_indices]
        self.ends = boundaries[start_indices + 1]
        self.bounds = np.searchsorted(self.starts, offsets)
        self.counts = np.diff(self.bounds)

    def text_numbers(self):
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self):
        return hash_bytes(self.data, self.starts, self.ends)

    def joined(self, mask):
        """Join the words selected by `mask` with single spaces, returning one string per text."""
        offsets = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        selected_indices = np.flatnonzero(mask)
        words = split_bytes(self.data, offsets).take(2 * selected_indices)
        words_by_text = pa.LargeListArray.from_arrays(
            np.searchsorted(selected_indices, self.bounds), words
        )
        return (
            pc.binary_join(words_by_text, pa.scalar(b" ", pa.large_binary()))
            .cast(pa.binary())
            .view(pa.string())
        )


def count_words(texts: pa.Array) -> pa.Array:
    """Count the words in each text. Unlike a regex search, this does not allocate a string per word."""
    counts = np.zeros(len(texts), np.int64)
    for text_slice in iter_text_slices(texts):
        counts[text_slice] = Words(texts[text_slice]).counts
    return pa.array(counts)
