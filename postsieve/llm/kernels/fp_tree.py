"""An FP-tree of document term vectors, with a branch-and-bound search for each item's top-k documents."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from postsieve.llm.kernels.arrays import (
    sizes_to_offsets,
    to_list_array,
    concat_ranges,
    iter_slices,
)
from postsieve.llm.kernels.words import (
    ALPHANUMERIC_TABLE,
    Words,
    split_bytes,
    iter_text_slices,
)

# Approximate number of terms per batch of searched items, and of cells (documents x terms) per tree.
TEAM_TERMS = 8192
TREE_CELLS = 8 << 20
_MAX_ID = np.iinfo(np.int64).max


def split_terms(texts):
    """Return the concatenated terms of all texts and the term count of each text."""
    words = Words(texts, ALPHANUMERIC_TABLE, fold_ascii_case=True)
    offsets = np.append(np.column_stack([words.starts, words.ends]), len(words.data))
    return (
        split_bytes(words.data, offsets).take(2 * np.arange(len(words.starts))),
        words.counts,
    )


def count_vocabulary_terms(terms, sizes, vocabulary):
    """Return, per text, the `vocabulary` indices of its terms and their term frequencies."""
    term_ids = pc.index_in(terms, vocabulary).fill_null(-1).to_numpy()
    keys, counts = np.unique(
        (np.repeat(np.arange(len(sizes)) << 32, sizes) + term_ids)[term_ids >= 0],
        return_counts=True,
    )
    offsets = np.searchsorted(keys >> 32, np.arange(len(sizes) + 1))
    return to_list_array(keys.astype(np.int32), offsets), to_list_array(
        counts.astype(np.int32), offsets
    )


def restricted_vectors(batches, vocabulary):
    """Map (doc_id, text) to doc_id, total term count and term frequencies restricted to the broadcast vocabulary."""
    for batch in batches:
        for text_slice in iter_text_slices(
            batch["text"], max(1 << 20, vocabulary.value.nbytes)
        ):
            terms, sizes = split_terms(batch["text"][text_slice])
            columns = (
                batch["doc_id"][text_slice],
                sizes,
                *count_vocabulary_terms(terms, sizes, vocabulary.value),
            )
            yield pa.record_batch(
                list(columns), names=["doc_id", "n_terms", "terms", "tfs"]
            )


class FpTree:
    """A path-compressed trie of document term sets, ordered with the most frequent term first.

    Each internal node splits the documents that continue with a given term (its first child) from that child's later
    siblings. Documents with identical paths form a balanced subtree. Node ids below `n_docs` are the document leaves.
    Every node stores its subtree's maximum tf per term, minimum m and minimum doc_id.
    """

    def __init__(self, tfs, m, doc_ids):
        """Build the tree from `tfs`, with a row per document and a column per term by descending document frequency."""
        self.n_docs, n_internal = len(tfs), len(tfs) - 1
        self.root = self.n_docs + n_internal - 1
        self.max_tf = np.concatenate([tfs, np.empty_like(tfs[1:])])
        m = m.tolist()
        doc_ids = doc_ids.tolist()
        heights = [0] * self.n_docs
        children = []

        # Merge adjacent runs in path order, deepest split first. Each run tracks its other end and its subtree root.
        order, split_depths = _sort_by_path(tfs > 0)
        roots = order.tolist()
        other_end = list(range(self.n_docs))
        splits = np.arange(1, self.n_docs)
        for node, split in enumerate(
            splits[np.lexsort([splits & -splits, -split_depths])].tolist(), self.n_docs
        ):
            left = roots[split - 1]
            right = roots[split]
            first = other_end[split - 1]
            last = other_end[split]
            other_end[first], other_end[last], roots[first], roots[last] = (
                last,
                first,
                node,
                node,
            )
            np.maximum(self.max_tf[left], self.max_tf[right], out=self.max_tf[node])
            m.append(min(m[left], m[right]))
            doc_ids.append(min(doc_ids[left], doc_ids[right]))
            heights.append(max(heights[left], heights[right]) + 1)
            children.append((left, right))
        self.min_m = np.array(m)
        self.min_doc_id = np.array(doc_ids)
        self.height = heights[-1]
        self.children = np.array(children, np.intp).reshape(n_internal, 2)


def _sort_by_path(has_term):
    """Return the row indices sorted by trie path, and the first term on which each adjacent pair differs."""
    packed = np.packbits(~has_term, axis=1)
    order = np.argsort(packed.view(f"S{packed.shape[1]}").ravel(), kind="stable")
    differs = np.diff(has_term[order], axis=0)
    return order, np.where(
        differs.any(axis=1), differs.argmax(axis=1), has_term.shape[1]
    )


class TopKSearchBatch:
    """A batch of items, each with its top-k documents so far in descending score order.

    Each item traverses a tree depth-first with its own stack. The traversals are independent but run in lockstep.
    """

    def __init__(self, items, frequency_ranks, k, saturation):
        """`items` must have item_no and the list columns `terms` and `weights`, with no empty lists."""
        self._item_nos = items["item_no"].to_numpy()
        self._saturation = saturation
        self._sizes = items["terms"].value_lengths().to_numpy()
        self._weights = items["weights"].flatten().to_numpy()
        self._starts = sizes_to_offsets(self._sizes)[:-1]
        terms = items["terms"].flatten().to_numpy()
        _, first_indices, self._columns = np.unique(
            frequency_ranks[terms], return_index=True, return_inverse=True
        )
        self._terms = terms[first_indices]
        self._vocabulary_size = len(frequency_ranks)
        self._best = np.zeros(
            (len(items), k),
            [("score", np.int64), ("doc_id", np.int64), ("is_null", bool)],
        )
        self.nodes_bounded = 0

    def search(self, docs):
        """Update the top-k results from a batch of documents with doc_id, m, terms and tfs."""
        term_to_column = np.full(self._vocabulary_size, -1)
        term_to_column[self._terms] = np.arange(len(self._terms))
        docs_per_tree = max(TREE_CELLS // len(self._terms), 1)
        for start in range(0, len(docs), docs_per_tree):
            chunk = docs.slice(start, docs_per_tree)
            columns = term_to_column[chunk["terms"].flatten().to_numpy()]
            counts = chunk["tfs"].flatten().to_numpy()
            rows = np.repeat(
                np.arange(len(chunk)), chunk["terms"].value_lengths().to_numpy()
            )
            is_query_term = columns >= 0
            tfs = np.zeros(
                (len(chunk), len(self._terms)),
                np.min_scalar_type(counts.max(initial=0)),
            )
            tfs[rows[is_query_term], columns[is_query_term]] = counts[is_query_term]
            tree = FpTree(
                tfs,
                chunk["m"].to_numpy(),
                chunk["doc_id"].fill_null(_MAX_ID).to_numpy(),
            )
            self._walk(tree, chunk["doc_id"].is_null().to_numpy(zero_copy_only=False))

    def results(self):
        is_match = self._best["score"] > 0
        matches = self._best[is_match]
        item_nos = np.repeat(self._item_nos, is_match.sum(axis=1))
        doc_ids = pa.array(matches["doc_id"].copy(), mask=matches["is_null"].copy())
        return pa.record_batch(
            {"item_no": item_nos, "doc_id": doc_ids, "score": matches["score"].copy()}
        )

    def _walk(self, tree, is_null):
        """Traverse the tree, visiting the child with the higher bound first. A leaf's bound is its exact score."""
        all_items = np.arange(len(self._best))
        stack_sizes = np.zeros(len(self._best), np.intp)
        stacks = np.zeros((len(all_items), tree.height + 1, 2), np.int64)

        def push(items, nodes, bounds):
            stacks[items, stack_sizes[items]] = np.column_stack([nodes, bounds])
            stack_sizes[items] += self._could_enter(
                items, bounds, tree.min_doc_id[nodes]
            )

        roots = np.full(len(all_items), tree.root)
        push(all_items, roots, self._bounds(tree, all_items, roots))
        while len(items := np.flatnonzero(stack_sizes)):
            stack_sizes[items] -= 1
            nodes, bounds = stacks[items, stack_sizes[items]].T
            is_candidate = self._could_enter(items, bounds, tree.min_doc_id[nodes])
            is_leaf = nodes < tree.n_docs
            if len(idx := np.flatnonzero(is_candidate & is_leaf)):
                self._enter(
                    items[idx],
                    bounds[idx],
                    tree.min_doc_id[nodes[idx]],
                    is_null[nodes[idx]],
                )
            if len(idx := np.flatnonzero(is_candidate & ~is_leaf)):
                children = tree.children[nodes[idx] - tree.n_docs].ravel()
                bounds = self._bounds(tree, np.repeat(items[idx], 2), children)
                lower_idx = 2 * np.arange(len(idx)) + (bounds[1::2] <= bounds[::2])
                for child_idx in (lower_idx, lower_idx ^ 1):
                    push(items[idx], children[child_idx], bounds[child_idx])

    def _bounds(self, tree, items, nodes):
        """Return, per (item, node) pair, an upper bound on the score of any document in the node's subtree."""
        self.nodes_bounded += len(nodes)
        sizes = self._sizes[items]
        entries = concat_ranges(self._starts[items], sizes)
        tf = tree.max_tf.take(
            np.repeat(nodes * len(self._terms), sizes) + self._columns[entries]
        ).astype(np.int64)
        saturated_tf = (
            10**9
            * tf
            // (1000 * tf + np.repeat(self._saturation * tree.min_m[nodes], sizes))
        )
        return np.add.reduceat(
            self._weights[entries] * saturated_tf, sizes_to_offsets(sizes)[:-1]
        )

    def _could_enter(self, items, scores, doc_ids):
        kth = self._best[items, -1]
        return (scores > kth["score"]) | (
            (scores == kth["score"]) & (scores > 0) & (doc_ids < kth["doc_id"])
        )

    def _enter(self, items, scores, doc_ids, is_null):
        top_k = self._best[items]
        top_k["score"][:, -1], top_k["doc_id"][:, -1], top_k["is_null"][:, -1] = (
            scores,
            doc_ids,
            is_null,
        )
        self._best[items] = np.take_along_axis(
            top_k, np.lexsort([top_k["doc_id"], -top_k["score"]]), axis=1
        )


def best_documents(batches, shared, k, saturation):
    """Yield each item's top `k` documents in one partition. Earlier results prune the search of later trees."""
    items, frequency_ranks = shared.value
    item_slices = iter_slices(items["terms"].value_lengths().to_numpy(), TEAM_TERMS)
    search_batches = [
        TopKSearchBatch(items[item_slice], frequency_ranks, k, saturation)
        for item_slice in item_slices
    ]
    for docs in batches:
        for search_batch in search_batches:
            search_batch.search(docs)
    for search_batch in search_batches:
        yield search_batch.results()
