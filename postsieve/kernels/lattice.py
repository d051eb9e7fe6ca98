"""Maximum-probability word segmentation of cleaned Han text, vectorized over a batch.

The texts in a batch are concatenated and indexed by character position. A *match* is a candidate
word at a given position. Matches are passed as parallel arrays, and those with the same start
position must be ordered by increasing length.
"""

from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

TIE_TOLERANCE = 1e-9
# Every character from U+4E00 to U+9FA5 takes three bytes in UTF-8 and one code unit in UTF-16.
UTF8_BYTES_PER_CHAR = 3
NUM_CODE_UNITS = 1 << 16
# With fewer unsolved spans than this, a vectorized step is slower than a sequential loop.
SEQUENTIAL_SPAN_THRESHOLD = 8


def concat_texts(texts):
    """Return the concatenated UTF-8 bytes, the UTF-16 code units and the character offsets of the texts."""
    offsets = np.zeros(len(texts) + 1, np.int64)
    np.cumsum(
        pc.binary_length(texts).to_numpy() // UTF8_BYTES_PER_CHAR, out=offsets[1:]
    )
    text_list = pa.ListArray.from_arrays([0, len(texts)], texts.cast(pa.string()))
    joined = pc.binary_join(text_list, "")[0]
    codes = np.frombuffer(joined.as_py().encode("utf-16-le"), "<u2").astype(np.intp)
    return joined.as_buffer(), codes, offsets


def build_trie(words, word_ids):
    """Build a trie with one level per prefix length: (prefix keys, word id or -1, has-children flags).

    A prefix is keyed by its last character and its parent's node index in the previous level. The
    first level contains every character, so its node indices are the code units themselves.
    """
    _, codes, offsets = concat_texts(words)
    lengths = np.diff(offsets)
    nodes = np.zeros(len(words), np.intp)
    levels = []
    for length in range(1, lengths.max(initial=1) + 1):
        active = lengths >= length
        keys = nodes[active] * NUM_CODE_UNITS + codes[offsets[:-1][active] + length - 1]
        prefixes = (
            pd.Index(np.unique(keys)) if levels else pd.RangeIndex(NUM_CODE_UNITS)
        )
        nodes[active] = prefixes.get_indexer(keys)
        # The extra last entry is a sentinel for index -1, which get_indexer returns for a missing prefix.
        ids = np.full(len(prefixes) + 1, -1)
        has_children = np.zeros(len(prefixes) + 1, bool)
        ids[nodes[lengths == length]] = word_ids[lengths == length]
        has_children[nodes[lengths > length]] = True
        levels.append((prefixes.copy(), ids, has_children))
    return levels


def find_matches(trie, codes, offsets):
    """Return the starts, ends and word ids of all matches by traversing the trie from every position at once."""
    within_text = np.ones(len(codes) + 1, bool)
    within_text[offsets] = False
    ends = np.arange(1, len(codes) + 1)
    nodes = codes
    matches = []
    for length, (prefixes, ids, has_children) in enumerate(trie, 1):
        if length > 1:
            nodes = prefixes.get_indexer(nodes * NUM_CODE_UNITS + codes[ends])
            ends = ends + 1
        word_ids = ids[nodes]
        hits = np.flatnonzero(word_ids >= 0)
        matches.append((ends[hits] - length, ends[hits], word_ids[hits]))
        active = np.flatnonzero(has_children[nodes] & within_text[ends])
        if not len(active):
            break
        ends, nodes = ends[active], nodes[active]
    return tuple(np.concatenate(arrays) for arrays in zip(*matches))


def add_unknown_characters(num_chars, starts, ends):
    """Append a single-character match at each position where no match starts."""
    unknown = np.ones(num_chars, bool)
    unknown[starts] = False
    unknown = np.flatnonzero(unknown)
    return np.concatenate([starts, unknown]), np.concatenate([ends, unknown + 1])


def select_best_matches(num_chars, starts, ends, weights):
    """Return the indices of the matches in the maximum-weight segmentation, in text order.

    Ties within `TIE_TOLERANCE` go to the longer first word. Boundaries that no match crosses split
    the text into independent spans, most only a few characters long, which are solved together by
    vectorized backward dynamic programming. The few longest spans are finished sequentially.
    """
    max_ends = np.zeros(num_chars + 1, np.intp)
    np.maximum.at(max_ends[1:], starts, ends)
    is_boundary = np.maximum.accumulate(max_ends) == np.arange(num_chars + 1)
    boundaries = np.flatnonzero(is_boundary)
    dist_to_end = np.repeat(boundaries[1:], np.diff(boundaries))[starts] - starts
    order = np.argsort(
        dist_to_end.astype(np.min_scalar_type(dist_to_end.max(initial=0))),
        kind="stable",
    )

    best_scores = np.full(num_chars, -np.inf)
    best_matches = np.zeros(num_chars, np.intp)
    suffix_scores = np.zeros(num_chars + 1)
    active_spans = np.cumsum(np.bincount(np.diff(boundaries))[::-1])[::-1]
    *steps, remaining = np.split(
        order,
        np.cumsum(np.bincount(dist_to_end))[active_spans >= SEQUENTIAL_SPAN_THRESHOLD],
    )
    for step in steps:
        step_starts = starts[step]
        scores = weights[step] + suffix_scores[ends[step]]
        np.maximum.at(best_scores, step_starts, scores)
        max_scores = best_scores[step_starts]
        np.maximum.at(
            best_matches, step_starts, step * (scores >= max_scores - TIE_TOLERANCE)
        )
        suffix_scores[step_starts] = max_scores * ~is_boundary[step_starts]
    remaining = remaining[np.argsort(-starts[remaining], kind="stable")]
    _choose_sequentially(
        *map(
            memoryview,
            (
                remaining,
                starts,
                ends,
                weights,
                is_boundary,
                suffix_scores,
                best_matches,
            ),
        )
    )
    return best_matches[_trace_word_starts(best_matches, ends, boundaries, is_boundary)]


def _choose_sequentially(
    matches, starts, ends, weights, is_boundary, suffix_scores, best_matches
):
    """Update `suffix_scores` and `best_matches` in place for `matches`, which must be sorted by descending start."""
    for start, candidates in groupby(matches, starts.__getitem__):
        max_score = -np.inf
        for match in candidates:
            score = weights[match] + suffix_scores[ends[match]]
            if score >= max_score - TIE_TOLERANCE:
                max_score, best_matches[start] = max(max_score, score), match
        suffix_scores[start] = 0.0 if is_boundary[start] else max_score


def _trace_word_starts(best_matches, ends, boundaries, is_boundary):
    """Return the word start positions by following the best matches forward from each span boundary."""
    is_word_start = is_boundary.copy()
    cursors = boundaries[:-1]
    while len(cursors) >= SEQUENTIAL_SPAN_THRESHOLD:
        cursors = ends[best_matches[cursors]]
        cursors = cursors[~is_boundary[cursors]]
        is_word_start[cursors] = True
    for cursor in cursors.tolist():
        while not is_boundary[cursor := ends[best_matches[cursor]]]:
            is_word_start[cursor] = True
    return np.flatnonzero(is_word_start[:-1])


def segment_with_trie(texts, trie, character_ids, weights):
    """Segment texts using an in-memory lexicon. Return the word ids and the word count of each text."""
    _, codes, offsets = concat_texts(texts)
    starts, ends, ids = find_matches(trie, codes, offsets)
    starts, ends = add_unknown_characters(len(codes), starts, ends)
    ids = np.concatenate([ids, character_ids[codes[starts[len(ids) :]]]])
    selected = select_best_matches(len(codes), starts, ends, weights[ids])
    return ids[selected], np.diff(np.searchsorted(starts[selected], offsets))


def segment_with_matches(texts, match_lists, unknown_weight):
    """Segment texts into lists of words, given each text's sorted list of (start, length, weight) matches."""
    utf8, codes, offsets = concat_texts(texts)
    starts, lengths, weights = (
        field.to_numpy() for field in match_lists.flatten().flatten()
    )
    starts = starts + np.repeat(
        offsets[:-1], match_lists.value_lengths().fill_null(0).to_numpy()
    )
    starts, ends = add_unknown_characters(len(codes), starts, starts + lengths)
    weights = np.concatenate(
        [weights, np.full(len(starts) - len(weights), unknown_weight)]
    )
    word_offsets = np.append(
        starts[select_best_matches(len(codes), starts, ends, weights)], len(codes)
    )
    words = pa.StringArray.from_buffers(
        len(word_offsets) - 1,
        pa.py_buffer((word_offsets * UTF8_BYTES_PER_CHAR).astype(np.int32)),
        utf8,
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(word_offsets, offsets).astype(np.int32), words
    )


def index_lexicon(words, freqs, total_freq, alphabet):
    """Assign ids to the union of `words` and the characters in `alphabet`, in code point order.

    Return the sorted terms and the (trie, character_ids, weights) arguments of `segment_with_trie`.
    Characters that are not in `words` get frequency 1.
    """
    terms = pa.concat_arrays([words, alphabet]).unique().sort()
    word_ids = pc.index_in(words, terms).to_numpy()
    counts = np.ones(len(terms))
    counts[word_ids] = freqs
    character_ids = np.zeros(NUM_CODE_UNITS, np.int32)
    character_ids[concat_texts(alphabet)[1]] = pc.index_in(alphabet, terms).to_numpy()
    return terms, (
        build_trie(words, word_ids),
        character_ids,
        np.log(counts / total_freq),
    )
