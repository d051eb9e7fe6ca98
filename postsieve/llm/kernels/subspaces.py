"""Stages of a cosine similarity join, implemented as range joins in subspaces.

Unit vectors are rotated, scaled and quantized to integers. Their distances are then exact in single precision, so all
tasks agree on the subspaces in which a pair is within range. Every radius includes a margin for quantization error.
"""

from statistics import NormalDist

import numpy as np
import pyarrow as pa

from postsieve.llm.kernels.links import Links
from postsieve.llm.kernels.words import split_bytes, texts_to_bytes

_SCALE = 1024
_ROW_BATCH_SIZE = 256
# A tile with more candidate pairs per row than this emits the rows involved instead of the pairs.
_MAX_PAIRS_PER_ROW = 2


def normalize_vectors(vectors):
    """Return L2-normalized vectors as the rows of a float64 matrix. They must be finite, non-zero and equal-length."""
    matrix = vectors.flatten().to_numpy().astype(float).reshape(len(vectors), -1)
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _within_distance(left, right, max_sq_dist):
    slack = np.float32(max_sq_dist) - np.square(left).sum(axis=1, keepdims=True)
    return np.square(right).sum(axis=1) - 2 * left @ right.T <= slack


class Subspaces:
    """A random rotation of `length`-dimensional vectors, split into blocks of at most `block_size` coordinates.

    Each block's budget is its share of the squared distance that `threshold` allows. By the pigeonhole principle, every
    matching pair is within budget in at least one block.
    """

    def __init__(self, length, block_size, threshold, seed):
        self._rotation = (
            np.linalg.qr(np.random.default_rng(seed).normal(size=(length, length)))[0]
            * _SCALE
        )
        self._coordinate = NormalDist(0, _SCALE / length**0.5)
        self.blocks = [
            slice(axes[0], axes[-1] + 1)
            for axes in np.array_split(range(length), -(-length // block_size))
        ]
        widths = np.array([block.stop - block.start for block in self.blocks])
        self.budgets = np.ceil(
            (_SCALE * np.sqrt((2 - 2 * threshold) * widths / length) + np.sqrt(widths))
            ** 2
        )

    def points(self, unit_vectors):
        return np.rint(unit_vectors @ self._rotation).astype(np.float32)

    def near(self, block, left, right):
        """Return a mask of the point pairs whose squared distance in `block` is within its budget."""
        return _within_distance(
            left[:, self.blocks[block]],
            right[:, self.blocks[block]],
            self.budgets[block],
        )

    def first_near_block(self, left, right):
        """Return the first block in which each row-aligned pair is within budget. Every pair must have such a block."""
        sq_dists = np.add.reduceat(
            np.square(left - right), [block.start for block in self.blocks], axis=1
        )
        return (sq_dists <= self.budgets).argmax(axis=1)

    def cells(self, block, points, depth):
        """Assign points to a grid of 2 ** depth cells and return (point index, cell, is_home) arrays.

        Each point is assigned to its home cell and replicated to every higher-numbered cell within range. A pair is
        therefore compared once, in the higher of its two home cells.
        """
        coordinates = points[:, self.blocks[block]].T
        point_idx = np.arange(len(points))
        sq_dist = np.zeros(len(points))
        cell = np.zeros(len(points), np.int64)
        home = np.zeros(len(points), np.int64)
        for axis, values in enumerate(coordinates):
            n_bins = 1 << len(range(axis, depth, len(coordinates)))
            splits = [
                round(self._coordinate.inv_cdf(i / n_bins)) + 0.5
                for i in range(1, n_bins)
            ]
            edges = np.array([-np.inf, *splits, np.inf])
            position = values[point_idx, None]
            cell_sq_dists = sq_dist[:, None] + np.square(
                position - np.clip(position, edges[:-1], edges[1:])
            )
            home = home * n_bins + np.searchsorted(splits, values)
            cells = cell[:, None] * n_bins + np.arange(n_bins)
            keep_mask = (cell_sq_dists <= self.budgets[block]) & (
                cells >= home[point_idx, None]
            )
            point_idx = point_idx[np.nonzero(keep_mask)[0]]
            cell = cells[keep_mask]
            sq_dist = cell_sq_dists[keep_mask]
        return point_idx, cell, cell == home[point_idx]


class SubspaceCache(dict):
    def __init__(self, block_size, threshold, seed):
        super().__init__()
        self.block_size = block_size
        self.threshold = threshold
        self.seed = seed

    def __missing__(self, length):
        return self.setdefault(
            length, Subspaces(length, self.block_size, self.threshold, self.seed)
        )


def place(batches, subspaces, carried):
    """Yield the `carried` columns once for every grid cell that a row's vector is assigned to.

    Each output row also has `block`, `cell`, `is_home` and `point`, the vector's coordinates in that block as int16.
    """
    for batch in batches:
        grids = np.column_stack(
            [batch["vector"].value_lengths().to_numpy(), batch["depth"].to_numpy()]
        )
        for length, depth in np.unique(grids, axis=0).tolist():
            group = batch.filter((grids == (length, depth)).all(axis=1))
            space = subspaces[length]
            for start in range(0, len(group), _ROW_BATCH_SIZE):
                rows = group.slice(start, _ROW_BATCH_SIZE)
                points = space.points(normalize_vectors(rows["vector"]))
                for block in range(len(space.blocks)):
                    point_idx, cell, is_home = space.cells(block, points, depth)
                    coords = points[point_idx, space.blocks[block]].astype(np.int16)
                    packed = split_bytes(
                        coords.tobytes(), np.arange(len(coords) + 1) * coords[0].nbytes
                    ).cast(pa.binary())
                    columns = {
                        "block": np.full(len(point_idx), block),
                        "cell": cell,
                        "is_home": is_home,
                        "point": packed,
                    }
                    yield pa.record_batch(
                        {name: rows[name].take(point_idx) for name in carried} | columns
                    )


def _range_join(tile, coordinates, max_sq_dist):
    """Yield batches of (left rows, right rows, mask of the pairs that are within range and not in the same clique)."""
    row_ids = tile["number"].to_numpy()
    cliques = tile["clique"].fill_null(-1).to_numpy()
    # Two vectors with the same home cell appear on both sides of the join, so order them to count the pair only once.
    sort_key = np.where(tile["is_home"].to_numpy(), row_ids, np.iinfo(np.int64).max)
    sorted_idx = np.argsort(sort_key)
    all_left, all_right = (
        sorted_idx[tile[side].to_numpy()[sorted_idx]]
        for side in ("is_left", "is_right")
    )
    for start in range(0, len(all_left), _ROW_BATCH_SIZE):
        left = all_left[start : start + _ROW_BATCH_SIZE]
        right = all_right[np.searchsorted(sort_key[all_right], sort_key[left[0]]) :]
        in_range = _within_distance(coordinates[left], coordinates[right], max_sq_dist)
        rows = in_range.any(axis=1)
        columns = in_range.any(axis=0)
        left = left[rows]
        right = right[columns]
        in_range = in_range[rows][:, columns]
        no_shared_clique = (cliques[left, None] < 0) | (
            cliques[left, None] != cliques[right]
        )
        yield left, right, in_range & no_shared_clique & (
            sort_key[left, None] < sort_key[right]
        )


def find_candidates(tile, subspaces):
    """Return a row per candidate pair in the tile's block, with the second row's `number` in the `other` column.

    If the tile has too many pairs, return each row involved once instead, with a null `other`.
    """
    coordinates = (
        np.frombuffer(texts_to_bytes(tile["point"])[0], np.int16)
        .reshape(len(tile), -1)
        .astype(np.float32)
    )
    max_sq_dist = subspaces[tile["length"][0].as_py()].budgets[tile["block"][0].as_py()]
    pairs = [np.empty((2, 0), np.intp)]
    n_pairs = 0
    has_candidate = np.zeros(len(tile), bool)
    for left, right, candidates in _range_join(tile, coordinates, max_sq_dist):
        has_candidate[left[candidates.any(axis=1)]] = has_candidate[
            right[candidates.any(axis=0)]
        ] = True
        if (
            n_pairs := n_pairs + np.count_nonzero(candidates)
        ) <= _MAX_PAIRS_PER_ROW * len(tile):
            left_idx, right_idx = np.nonzero(candidates)
            pairs.append([left[left_idx], right[right_idx]])
    tile = tile.drop_columns(["point", "length"])
    if n_pairs > _MAX_PAIRS_PER_ROW * len(tile):
        return tile.append_column("other", pa.nulls(len(tile), pa.int64())).filter(
            has_candidate
        )
    left_idx, right_idx = np.concatenate(pairs, axis=1)
    return tile.take(left_idx).append_column("other", tile["number"].take(right_idx))


def verify_pairs(batches, subspaces):
    """Yield links in both directions for the candidate pairs that meet the cosine threshold.

    Each pair carries the earliest `block` that emitted it. If it is within range in an even earlier block, it is
    skipped because that block already reports it.
    """
    for batch in batches:
        for length in batch["length"].unique().to_pylist():
            pairs, space = (
                batch.filter(batch["length"].to_numpy() == length),
                subspaces[length],
            )
            left, right = (
                normalize_vectors(pairs[side].field("vector"))
                for side in ("one", "other")
            )
            is_first_block = (
                space.first_near_block(space.points(left), space.points(right))
                == pairs["block"].to_numpy()
            )
            links = pairs.filter(
                is_first_block
                & (np.einsum("ij,ij->i", left, right) >= subspaces.threshold)
            )
            for src, dst in (
                (links["one"], links["other"]),
                (links["other"], links["one"]),
            ):
                endpoints = {"node": src.field("node"), "neighbour": dst.field("node")}
                yield pa.record_batch(endpoints | {"n_links": dst.field("members")})


def verify_tile(tile, subspaces):
    """Return the link results for a dense tile whose rows include their full vectors.

    Pairs already covered by a clique or an earlier block are excluded.
    """
    unit_vectors = normalize_vectors(tile["vector"].combine_chunks())
    block = tile["block"][0].as_py()
    space = subspaces[unit_vectors.shape[1]]
    links = Links(tile["node"].combine_chunks(), tile["members"].to_numpy())
    points = space.points(unit_vectors)
    for left, right, candidates in _range_join(
        tile, points[:, space.blocks[block]], space.budgets[block]
    ):
        is_match = candidates & (
            unit_vectors[left] @ unit_vectors[right].T >= subspaces.threshold
        )
        for earlier_block in range(block):
            if is_match.any():
                is_match &= ~space.near(earlier_block, points[left], points[right])
        left_idx, right_idx = np.nonzero(is_match)
        links.add(left[left_idx], right[right_idx])
    return links.findings()
