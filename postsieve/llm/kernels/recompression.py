"""Recompression of word sequences, and the stages that use it to find duplicate windows.

A position is a word offset into a chunk's concatenated documents. A window is identified by its first word's position.
"""

from itertools import count

import numpy as np
import pyarrow as pa

from postsieve.llm.kernels.arrays import (
    GOLDEN_RATIO_64,
    sizes_to_offsets,
    changes,
    to_list_array,
    mix,
    concat_ranges,
)
from postsieve.llm.kernels.counting import COUNT_DTYPE, resolve_corpus_counts
from postsieve.llm.kernels.parcels import build_records, unpack_packets
from postsieve.llm.kernels.words import Words, iter_text_slices

# A span of consecutive `windows`. `key` and `check` form a 96-bit fingerprint of all their words. A span is `settled`
# if it duplicates an earlier span in the same chunk, and is then shuffled under a salted key to avoid skew.
SPAN_DTYPE = np.dtype(
    [
        ("key", "u8"),
        ("check", "u4"),
        ("doc_id", "i8"),
        ("start", "u4"),
        ("windows", "u4"),
        ("settled", "?"),
    ]
)
_REPEAT_DTYPE = np.dtype([("start", "u4"), ("windows", "u4")])


def compress_runs(symbols, is_boundary=False):
    """Collapse each run of equal symbols into one symbol. Return the new symbols and a mask of the run starts.

    A symbol flagged in `is_boundary` is never merged with the preceding symbol.
    """
    is_start = changes(symbols) | is_boundary
    run_starts = np.flatnonzero(is_start)
    compressed = symbols[run_starts]
    lengths = np.diff(run_starts, append=len(symbols))
    runs = np.flatnonzero(lengths > 1)
    compressed[runs] = mix(
        compressed[runs] + lengths[runs].view(np.uint64) * GOLDEN_RATIO_64
    )
    return compressed, is_start


def compress_pairs(symbols, is_right, is_boundary=False):
    """Like `compress_runs`, but merge each left symbol with the right symbol that directly follows it, if any."""
    compressed = symbols.copy()
    is_start = np.ones(len(symbols), bool)
    is_start[1:] = is_right[1:] <= is_right[:-1]
    is_start |= is_boundary
    right_idx = np.flatnonzero(~is_start)
    compressed[right_idx - 1] = mix(
        symbols[right_idx - 1] * GOLDEN_RATIO_64 + symbols[right_idx]
    )
    return compressed.compress(is_start), is_start


def _is_right_symbol(symbols, level):
    return (mix(symbols + np.uint64(level)) & np.uint64(1)).astype(bool)


def recompress(word_hashes, text_ids, rounds):
    """Apply `rounds` of run and pair compression within each text. Return the symbols and their start positions."""
    symbols = word_hashes
    starts = np.arange(len(word_hashes))
    is_boundary = changes(text_ids)
    for level in range(2 * rounds):
        if level % 2:
            symbols, is_start = compress_pairs(
                symbols, _is_right_symbol(symbols, level), is_boundary
            )
        else:
            symbols, is_start = compress_runs(symbols, is_boundary)
        starts = starts.compress(is_start)
        is_boundary = is_boundary.compress(is_start)
    return symbols, starts


def iter_window_cores(hashes, starts, width, min_core):
    """Yield (core hash, first window, window count) for the cores of the windows at `starts`, level by level.

    A window's core at a given level is the span of symbols that does not depend on the surrounding text. Each round
    trims the outer symbols that could merge with a symbol outside the core. The last core that still spans `min_core`
    words is reported. Every decision depends only on the window's own words, so equal windows get the same hash.
    """
    symbols = hashes
    offsets = np.arange(len(hashes) + 1)
    first = starts
    last = starts
    low = starts
    high = starts + width - 1
    for level in count():
        if not len(first):
            return
        if level % 2:
            is_right = _is_right_symbol(symbols, level)
            compressed, is_start = compress_pairs(symbols, is_right)
            trim_low = is_right[low]
            trim_high = ~is_right[high]
        else:
            compressed, is_start = compress_runs(symbols)
            # After the first round, the word adjacent to the core is inside the window and usually rules out a run.
            trim_low = (
                level == 0 or hashes[offsets[low] - 1] == hashes[offsets[low + 1] - 1]
            )
            trim_high = level == 0 or hashes[offsets[high + 1]] == hashes[offsets[high]]
        parents = np.cumsum(is_start) - 1
        new_offsets = offsets.compress(np.append(is_start, True))
        new_low = parents[low] + trim_low
        new_high = parents[high] - trim_high
        is_active = new_offsets[new_high + 1] - new_offsets[new_low] >= min_core

        done = np.flatnonzero(~is_active)
        sums = np.cumsum(symbols)
        yield mix(sums[high[done]] - sums[low[done]] + symbols[low[done]]), first[
            done
        ], last[done] - first[done] + 1

        # Merge adjacent windows that now have the same core.
        differs = changes(new_low, new_high)
        heads = np.flatnonzero(differs & is_active)
        tails = np.flatnonzero(np.roll(differs, -1) & is_active)
        first = first[heads]
        last = last[tails]
        low = new_low[heads]
        high = new_high[heads]
        symbols, offsets = compressed, new_offsets


def name_long_stretches(chunk, width, rounds):
    """Return a span record per high-level symbol, covering the windows that start in it.

    The fingerprint includes the trailing words that those windows extend into.
    """
    words = Words(chunk["text"])
    hashes = words.hashes()
    text_ids = words.text_numbers()
    symbols, starts = recompress(hashes, text_ids, rounds)
    ends = np.append(starts, len(hashes))[1:]
    text_ends = words.bounds[text_ids[starts] + 1]
    tail = (
        hashes.take(ends + step, mode="clip") * (ends + step < text_ends)
        for step in range(width - 1)
    )
    key, check = _fingerprint(
        [
            symbols,
            np.diff(np.append(np.uint64(0), np.cumsum(hashes))[np.append(0, ends)]),
            *tail,
        ]
    )
    n_windows = np.minimum(ends, text_ends - width + 1) - starts
    return _stretches(
        chunk,
        words,
        *(values[n_windows > 0] for values in (key, check, starts, n_windows))
    )


def _decode_repeat_starts(replies):
    repeats = unpack_packets(replies, _REPEAT_DTYPE)[0]
    return concat_ranges(
        repeats["start"].astype(np.int64), repeats["windows"].astype(np.int64)
    )


def _iter_chunk_cores(chunk, long_repeats, width, min_core):
    """Return the concatenated output of `iter_window_cores` for a chunk's windows, excluding known duplicates.

    Known duplicates can be skipped because any window that matches one also matches its earlier occurrence.
    """
    parts, offset = [
        (np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64))
    ], 0
    repeat_starts = _decode_repeat_starts(long_repeats)
    for text_slice in iter_text_slices(chunk["text"]):
        words = Words(chunk["text"][text_slice])
        starts = concat_ranges(
            words.bounds[:-1], np.maximum(words.counts - width + 1, 0)
        )
        starts = starts[
            np.isin(offset + starts, repeat_starts, invert=True, kind="table")
        ]
        parts += [
            (key, offset + first, n)
            for key, first, n in iter_window_cores(
                words.hashes(), starts, width, min_core
            )
        ]
        offset += words.bounds[-1]
    return [np.concatenate(column) for column in zip(*parts)]


def count_cores(chunk, long_repeats, width, min_core):
    keys, counts = np.unique(
        _iter_chunk_cores(chunk, long_repeats, width, min_core)[0], return_counts=True
    )
    return build_records(COUNT_DTYPE, key=keys, count=counts)


def name_windows(chunk, replies, buckets, width, min_core):
    """Return a span record per window whose core occurs more than once in the corpus.

    Rows of `replies` hold core counts where `is_count` is set, and long duplicate spans otherwise.
    """
    is_count = replies["is_count"].to_numpy()
    cores, first, n_windows = _iter_chunk_cores(
        chunk, replies.filter(~is_count), width, min_core
    )
    keys, inverse, counts = np.unique(cores, return_inverse=True, return_counts=True)
    is_shared = (
        resolve_corpus_counts(keys, counts, replies.filter(is_count), buckets)[inverse]
        > 1
    )
    starts = np.sort(concat_ranges(first[is_shared], n_windows[is_shared]))
    words = Words(chunk["text"])
    hashes = words.hashes()
    return _stretches(
        chunk,
        words,
        *_fingerprint(hashes[starts + step] for step in range(width)),
        starts,
        1
    )


def _fingerprint(parts):
    key = check = np.uint64(0)
    for part in parts:
        key = mix(key + part)
        check = mix(check * GOLDEN_RATIO_64 ^ part)
    return key, check


def _stretches(chunk, words, key, check, starts, n_windows):
    doc_ids = chunk["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy()
    doc_ids = doc_ids[np.searchsorted(words.bounds, starts, "right") - 1]
    spans = build_records(
        SPAN_DTYPE,
        key=key,
        check=check,
        doc_id=doc_ids,
        start=starts,
        windows=n_windows,
    )

    order = np.lexsort((spans["check"], key))
    duplicates = order[~changes(key[order], spans["check"][order])]
    spans["settled"][duplicates] = True
    chunk_id = chunk["chunk"][:1].to_numpy().astype(np.uint64)
    spans["key"][duplicates] = mix(
        chunk_id * GOLDEN_RATIO_64 + (spans["start"][duplicates] >> 10)
    )
    spans["check"][duplicates] = 0
    return spans


def repeated_stretches(spans, source_chunks):
    """Return a mask and reply records for all spans except the earliest with each fingerprint.

    Ties on `doc_id` are broken by chunk order.
    """
    pending = np.flatnonzero(~spans["settled"])
    order = pending[
        np.lexsort(
            [
                source_chunks[pending],
                *(spans[field][pending] for field in ("doc_id", "check", "key")),
            ]
        )
    ]
    is_repeat = spans["settled"].copy()
    is_repeat[order] = ~changes(spans["key"][order], spans["check"][order])
    return is_repeat, build_records(
        _REPEAT_DTYPE,
        **{field: spans[field][is_repeat] for field in _REPEAT_DTYPE.names}
    )


def remove_windows(chunk, replies, width):
    """Return the chunk's documents with the words of duplicate windows removed."""
    words = Words(chunk["text"])
    starts = np.sort(_decode_repeat_starts(replies))
    rows = np.searchsorted(words.bounds, starts, "right") - 1
    is_span_start = changes(rows) | (np.diff(starts, prepend=0) > width)
    rows = rows[is_span_start]
    begins = starts[is_span_start]
    ends = starts[np.roll(is_span_start, -1)] + width
    keep_mask = np.ones(words.bounds[-1], bool)
    keep_mask[concat_ranges(begins, ends - begins)] = False
    spans = pa.StructArray.from_arrays(
        [begins - words.bounds[rows], ends - words.bounds[rows]], ["start", "end"]
    )
    span_offsets = np.searchsorted(rows, np.arange(len(chunk) + 1))
    return pa.table(
        {
            "doc_id": chunk["doc_id"],
            "n_words": words.counts,
            "n_removed": np.diff(sizes_to_offsets(ends - begins)[span_offsets]),
            "removed": to_list_array(spans, span_offsets),
            "text": words.joined(keep_mask),
        }
    )
