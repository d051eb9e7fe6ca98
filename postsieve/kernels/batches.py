"""Helpers for splitting Arrow batches."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Target chunk size in bytes of text, small enough to keep the working arrays in the CPU cache.
PIECE_SIZE = 100_000


def pieces(batch):
    """Yield slices that split a batch of texts into chunks of about `PIECE_SIZE` bytes, on row boundaries."""
    byte_lengths = pc.binary_length(batch).to_numpy()
    chunk_ids = (np.cumsum(byte_lengths) - byte_lengths) // PIECE_SIZE
    boundaries = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1).tolist(), len(batch)]
    for start, stop in zip(boundaries, boundaries[1:]):
        yield slice(start, stop)


def split_into_lists(values, lengths):
    """Split `values` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), values
    )
