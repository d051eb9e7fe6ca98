"""Connected components of a graph small enough to fit in memory."""

import numpy as np
import pyarrow as pa


def label_components(batches):
    """Read (node, neighbour) edges and yield each node with its component's root as `leader`."""
    batches = list(batches)
    if not batches:
        return
    edges = pa.Table.from_batches(batches)
    encoded = pa.concat_arrays(
        [*edges["node"].chunks, *edges["neighbour"].chunks]
    ).dictionary_encode()
    src, dst = encoded.indices.to_numpy().reshape(2, -1)
    parents = np.arange(len(encoded.dictionary))
    while (parents[src] != parents[dst]).any():
        roots = parents[src], parents[dst]
        np.minimum.at(parents, np.maximum(*roots), np.minimum(*roots))
        while (parents[parents] != parents).any():
            parents = parents[parents]
    yield pa.record_batch(
        {"node": encoded.dictionary, "leader": encoded.dictionary.take(parents)}
    )
