"""Aggregate the edges found by one task, using memory proportional to the number of nodes rather than edges."""

import numpy as np
import pyarrow as pa


class Links:
    """Union-find over `nodes` with per-node link counts. `row_counts` is the number of rows each node represents."""

    def __init__(self, nodes, row_counts):
        self._nodes, self._members = nodes, row_counts
        self._leaders = np.arange(len(nodes))
        self._counts = np.zeros(len(nodes), np.int64)

    def add(self, src, dst):
        """Add edges, given as arrays of endpoint indices. Each edge must be added only once."""
        np.add.at(self._counts, src, self._members[dst])
        np.add.at(self._counts, dst, self._members[src])
        roots = self._leaders
        while (unmerged := roots[src] != roots[dst]).any():
            src = roots[src[unmerged]]
            dst = roots[dst[unmerged]]
            np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
            while (roots[roots] != roots).any():
                roots[:] = roots[roots]

    def findings(self):
        """Return each linked node, the first node in its connected component, and the number of rows it links to."""
        linked = np.flatnonzero(self._counts)
        endpoints = {
            "node": self._nodes.take(linked),
            "neighbour": self._nodes.take(self._leaders[linked]),
        }
        return pa.table({**endpoints, "n_links": self._counts[linked]})
