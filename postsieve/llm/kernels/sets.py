"""Stages of an exact Jaccard similarity join on sets of 64-bit tokens.

All sets order their tokens by ascending corpus frequency. Tokens unique to one document sort first and can never
match, so only their count is stored. Thresholds are `Fraction` values, so all bounds are exact.
"""

from hashlib import blake2b

import numpy as np
import pyarrow as pa

from postsieve.llm.kernels.arrays import (
    sizes_to_offsets,
    changes,
    to_list_array,
    mix,
    concat_ranges,
)
from postsieve.llm.kernels.counting import COUNT_DTYPE, resolve_corpus_counts
from postsieve.llm.kernels.links import Links
from postsieve.llm.kernels.parcels import build_records
from postsieve.llm.kernels.words import Words, iter_text_slices

_COLUMN_BATCH_SIZE = 4096


def shingles(texts, width):
    """Return (text index, token) arrays for all shingles of `width` consecutive words, ignoring ASCII case.

    A non-empty text with fewer than `width` words produces a single shingle.
    """
    words = Words(texts, fold_ascii_case=True)
    offsets = sizes_to_offsets(np.maximum(words.counts, width))
    padded = np.zeros(offsets[-1] + width, np.uint64)
    padded[concat_ranges(offsets[:-1], words.counts)] = words.hashes()
    tokens = np.zeros(offsets[-1], np.uint64)
    for step in range(width):
        tokens = mix(tokens + padded[step : step + len(tokens)])
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    return (
        np.repeat(np.arange(len(counts)), counts),
        tokens[concat_ranges(offsets[:-1], counts)],
    )


def _build_postings(chunk, tokens_of):
    """Return the chunk's sorted distinct tokens, their document frequencies and their concatenated posting lists."""
    parts = [
        (text_slice.start, *tokens_of(chunk["text"][text_slice]))
        for text_slice in iter_text_slices(chunk["text"])
    ]
    rows = np.concatenate([offset + rows for offset, rows, _ in parts])
    tokens = np.concatenate([tokens for *_, tokens in parts])
    order = np.argsort(tokens, kind="stable")
    rows, tokens = rows[order], tokens[order]
    is_distinct = changes(tokens, rows)
    rows, tokens = rows[is_distinct], tokens[is_distinct]
    starts = np.flatnonzero(changes(tokens))
    return tokens[starts], np.diff(starts, append=len(tokens)), rows


def count_tokens(chunk, tokens_of):
    tokens, counts, _ = _build_postings(chunk, tokens_of)
    return build_records(COUNT_DTYPE, key=tokens, count=counts)


def min_required_overlap(size, share):
    """Return `size * share`, rounded up."""
    return -(-size * share.numerator // share.denominator)


def min_overlap_ratio(threshold):
    """Return the minimum fraction of its tokens that the smaller of two matching sets shares with the larger."""
    return 2 * threshold / (1 + threshold)


def choose_prefix_matches(frequencies, overlap, max_matches):
    """Choose how many prefix tokens a candidate must share. Each match beyond the first extends the prefix by one.

    Filtering scans the other sets in the posting lists of all prefix tokens. A candidate must appear in them `matches`
    times, and at least once within the shortest prefix, which bounds the candidate count. Verifying each candidate
    costs one pass over the set.
    """
    matches = np.arange(1, min(max_matches, overlap) + 1)
    filter_cost = np.cumsum(frequencies - 1.0)[len(frequencies) - overlap + matches - 1]
    max_candidates = np.minimum(filter_cost // matches, filter_cost[0])
    return int(matches[np.argmin(filter_cost + max_candidates * len(frequencies))])


def describe_sets(chunk, replies, buckets, tokens_of, threshold, max_matches):
    """Return each document's set size and, if it shares enough tokens to match at all, its join metadata.

    Sets with the same size and the same shared tokens get the same `node`. `home` is the smallest token whose frequency
    is close to that of the last prefix token. Near-duplicates usually agree on it despite rare edits or boilerplate.
    """
    tokens, counts, rows = _build_postings(chunk, tokens_of)
    frequencies = resolve_corpus_counts(tokens, counts, replies, buckets)
    tokens = np.repeat(tokens, counts).view(np.int64)
    frequencies = np.repeat(frequencies, counts)
    sizes = np.bincount(rows, minlength=len(chunk))
    overlaps = min_required_overlap(sizes, threshold)
    n_shared = np.bincount(rows[frequencies > 1], minlength=len(chunk))
    n_shared[n_shared < overlaps] = 0
    selected = np.flatnonzero((frequencies > 1) & (n_shared > 0)[rows])
    selected = selected[np.lexsort((frequencies[selected], rows[selected]))]
    tokens = tokens[selected]
    frequencies = frequencies[selected]
    offsets = sizes_to_offsets(n_shared)

    nodes = [None] * len(chunk)
    homes = np.zeros(len(chunk), np.int64)
    matches = np.zeros(len(chunk), np.int32)
    for row in np.flatnonzero(n_shared):
        row_tokens = tokens[offsets[row] : offsets[row + 1]]
        row_freqs = frequencies[offsets[row] : offsets[row + 1]]
        prefix_end_freq = row_freqs[-overlaps[row]]
        nodes[row] = blake2b(
            sizes[row].tobytes() + row_tokens.tobytes(), digest_size=16
        ).hexdigest()
        homes[row] = row_tokens[
            (2 * row_freqs > prefix_end_freq) & (row_freqs < 2 * prefix_end_freq)
        ].min()
        matches[row] = choose_prefix_matches(row_freqs, overlaps[row], max_matches)
    metadata = {
        "size": sizes,
        "node": pa.array(nodes, pa.string()),
        "home": homes,
        "matches": matches,
    }
    return pa.table(
        {
            "doc_id": chunk["doc_id"],
            "row_hash": chunk["row_hash"],
            **metadata,
            "tokens": to_list_array(tokens, offsets),
        }
    )


class _Tile:
    """The sets of one or two blocks, with tokens remapped to dense IDs starting at 0."""

    def __init__(self, sets, threshold):
        self.threshold = threshold
        self.sizes = sets.field("size").to_numpy()
        self.matches = sets.field("matches").to_numpy()
        self.lengths = sets.field("tokens").value_lengths().to_numpy()
        self.starts = sizes_to_offsets(self.lengths)[:-1]
        vocabulary, self.tokens = np.unique(
            sets.field("tokens").flatten().to_numpy(), return_inverse=True
        )
        self.n_tokens = len(vocabulary)

    def candidates(self, larger, smaller):
        """Return a mask of the pairs that pass the size filter and the larger set's prefix filter."""
        sizes = self.sizes
        overlaps = min_required_overlap(self.sizes, self.threshold)
        is_candidate = (sizes[smaller] <= sizes[larger, None]) & (
            sizes[smaller] >= overlaps[larger, None]
        )
        slack = self.lengths[smaller] - min_required_overlap(
            sizes[smaller], min_overlap_ratio(self.threshold)
        )
        for matches in np.unique(self.matches[larger][is_candidate.any(axis=1)]):
            is_probe = self.matches[larger] == matches
            probe_lengths = (self.lengths - overlaps)[larger[is_probe]] + matches
            index_lengths = np.minimum(slack + matches, self.lengths[smaller]) * (
                slack >= 0
            )
            is_candidate[is_probe] &= (
                self._shared(larger[is_probe], probe_lengths, smaller, index_lengths)
                >= matches
            )
        return is_candidate

    def verified(self, left, right, candidates):
        """Return the left and right set indices of the candidate pairs that meet the threshold."""
        rows = candidates.any(axis=1)
        columns = candidates.any(axis=0)
        left, right = left[rows], right[columns]
        overlap = self._shared(left, self.lengths[left], right, self.lengths[right])
        is_match = overlap >= min_required_overlap(
            self.sizes[left, None] + self.sizes[right] - overlap, self.threshold
        )
        left_idx, right_idx = np.nonzero(is_match & candidates[rows][:, columns])
        return left[left_idx], right[right_idx]

    def _shared(self, left, left_lengths, right, right_lengths):
        """Count the tokens that each pair of sets shares within prefixes of the given lengths."""
        sides = [
            (
                len(sets),
                np.repeat(np.arange(len(sets)), lengths),
                self.tokens[concat_ranges(self.starts[sets], lengths)],
            )
            for sets, lengths in ((left, left_lengths), (right, right_lengths))
        ]
        in_both = np.logical_and(
            *(np.bincount(tokens, minlength=self.n_tokens) for *_, tokens in sides)
        )
        token_to_column = np.where(in_both, np.cumsum(in_both) - 1, -1)
        n_columns = np.count_nonzero(in_both)
        overlaps = np.zeros((len(left), len(right)), np.int64)
        for start in range(0, n_columns, _COLUMN_BATCH_SIZE):
            width = min(_COLUMN_BATCH_SIZE, n_columns - start)
            indicators = []
            for height, rows, tokens in sides:
                columns = token_to_column[tokens] - start
                in_batch = (columns >= 0) & (columns < width)
                indicators.append(np.zeros((height, width), np.float32))
                indicators[-1][rows[in_batch], columns[in_batch]] = 1
            overlaps += (indicators[0] @ indicators[1].T).astype(np.int64)
        return overlaps


def compare_blocks(batches, threshold):
    """Join the two blocks in each row, or self-join a single block, and yield the link results."""
    for batch in batches:
        results = []
        for blocks in batch["blocks"]:
            sets = blocks.values.flatten()
            tile = _Tile(sets, threshold)
            left = np.arange(len(blocks[0]))
            if len(blocks) == 2:
                right = np.arange(len(left), len(sets))
                candidates = (
                    tile.candidates(left, right) | tile.candidates(right, left).T
                )
            else:
                right = left
                candidates = tile.candidates(left, left)
                candidates = np.triu(candidates | candidates.T, 1)
            links = Links(sets.field("node"), sets.field("members").to_numpy())
            links.add(*tile.verified(left, right, candidates))
            results.append(links.findings())
        if results:
            yield from pa.concat_tables(results).combine_chunks().to_batches()
