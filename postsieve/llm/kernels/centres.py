"""Centroids of dense vector clusters. Vectors within half the threshold angle of one centroid form a clique."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from postsieve.llm.kernels.subspaces import normalize_vectors

# Well above the rounding error of a cosine similarity, so no pair in a clique could fail verification.
_MARGIN = 1e-9


class Centres:
    """Centroids with `least` or more vectors of a `sample` (family, vector) within half the threshold angle."""

    def __init__(self, sample, threshold, least):
        self._reach = np.sqrt((1 + threshold) / 2) + _MARGIN
        self._by_family = {}
        self.count = 0
        for family in sample["family"].unique().to_pylist():
            unit_vectors = normalize_vectors(
                sample["vector"]
                .filter(pc.equal(sample["family"], family))
                .combine_chunks()
            )
            if centroids := list(self._densest_first(unit_vectors, threshold, least)):
                self._by_family[family] = self.count, np.array(centroids)
                self.count += len(centroids)

    def _densest_first(self, unit_vectors, threshold, least):
        adjacency = unit_vectors @ unit_vectors.T >= threshold
        is_unassigned = np.ones(len(unit_vectors), bool)
        for seed in np.argsort(-adjacency.sum(axis=1), kind="stable"):
            in_cluster = adjacency[seed] & is_unassigned
            if is_unassigned[seed] and in_cluster.sum() >= least:
                is_unassigned &= ~in_cluster
                centroid = unit_vectors[in_cluster].sum(axis=0)
                centroid /= max(np.linalg.norm(centroid), _MARGIN)
                if (
                    np.count_nonzero(unit_vectors[in_cluster] @ centroid >= self._reach)
                    >= least
                ):
                    yield centroid

    def cliques(self, families, vectors):
        """Return, per vector, the id of its family's first centroid within half the threshold angle, or null."""
        clique_ids = np.full(len(vectors), -1)
        for family in self._by_family.keys() & families.unique().to_pylist():
            (first_id, centroids), rows = self._by_family[family], np.flatnonzero(
                pc.equal(families, family)
            )
            in_radius = (
                normalize_vectors(vectors.take(rows)) @ centroids.T >= self._reach
            )
            clique_ids[rows] = np.where(
                in_radius.any(axis=1), first_id + in_radius.argmax(axis=1), -1
            )
        return pa.array(clique_ids, mask=clique_ids < 0)
