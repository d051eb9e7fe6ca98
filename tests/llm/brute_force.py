"""Pure Python reference implementations of the corpus operators, written for clarity rather than speed."""

import re
from collections import defaultdict
from fractions import Fraction
from itertools import combinations


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def without_repeats(rows, window):
    """Remove duplicate passages from (doc_id, text) rows, yielding doc_id, n_words, n_removed and the remaining text."""
    seen = set()
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0])):
        words, removed = split_words(text), set()
        for start in range(len(words) - window + 1):
            passage = tuple(words[start : start + window])
            if passage in seen:
                removed.update(range(start, start + window))
            seen.add(passage)
        yield doc_id, len(words), len(removed), " ".join(
            w for i, w in enumerate(words) if i not in removed
        )


def build_shingle_set(text, width=5):
    words = split_words((text or "").encode().lower().decode())
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def find_similar_pairs(sets, threshold):
    """Return the index pairs of overlapping sets whose Jaccard similarity is at least the threshold."""
    inverted_index = defaultdict(list)
    for position, tokens in enumerate(sets):
        for token in tokens:
            inverted_index[token].append(position)
    candidates = {
        pair
        for group in set(map(tuple, inverted_index.values()))
        for pair in combinations(group, 2)
    }
    return [
        (a, b)
        for a, b in candidates
        if len(sets[a] & sets[b]) >= Fraction(str(threshold)) * len(sets[a] | sets[b])
    ]


def find_connected_components(ids, edges):
    """Return, for each node index, the smallest id in its connected component and its degree."""
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    component_ids = {}
    for start in range(len(ids)):
        if start not in component_ids:
            visited, frontier = {start}, {start}
            while frontier := {b for a in frontier for b in neighbours[a]} - visited:
                visited |= frontier
            component_ids |= dict.fromkeys(
                visited,
                min((ids[i] for i in visited if ids[i] is not None), default=None),
            )
    return [(component_ids[i], len(neighbours[i])) for i in range(len(ids))]
