"""Build one shard's part of a conversation trie by intersecting bitsets of its conversations.

A *posting* is a turn at a position, identified by a 128-bit hash. A node's hash is the XOR of the postings on its path,
so it is the same in every shard. Bit i of a bitset represents the shard's i-th conversation, in id order.
"""

from collections import defaultdict
from hashlib import sha256
from itertools import groupby

import numpy as np
import pyarrow as pa

from postsieve.llm.kernels.arrays import sizes_to_offsets, iter_slices

_INT_COLUMNS = (
    "node_no",
    "parent_no",
    "high",
    "low",
    "depth",
    "words",
    "first_member",
    "members",
)
SHARD_NODE_SCHEMA = pa.schema(
    [("shard", pa.struct({"conv_id": pa.int64(), "depth": pa.int64()}))]
    + [(name, pa.int64()) for name in _INT_COLUMNS]
    + [(name, pa.list_(pa.int64())) for name in ("ending", "continuing")]
)
_DIGESTS_PER_BATCH = 10_000


def walk_shards(batches, shard_turns):
    """Group sorted conversation segments into shards of about `shard_turns` turns, and yield each shard's nodes."""
    for batch in batches:
        for shard_slice in iter_slices(
            batch["turns"].value_lengths().to_numpy() + 1, shard_turns
        ):
            segments = batch[shard_slice].to_pylist()
            shard_key = segments[0]["conv_id"], segments[0]["depth"]
            columns = zip(*((shard_key, *node) for node in Postings(segments).walk()))
            yield pa.record_batch(
                [list(column) for column in columns], schema=SHARD_NODE_SCHEMA
            )


class Postings:
    """A shard's inverted index, mapping each posting to the bitset of conversations that contain it.

    A segment (or stretch) is a run of one conversation's `turns` that starts below the node (`high`, `low`, `depth`).
    """

    def __init__(self, segments):
        self._stretches = segments
        self._holders = defaultdict(int)
        self._tops = defaultdict(int)
        self._stops = defaultdict(int)
        self._unfinished = 0
        for index, segment in enumerate(segments):
            bit = 1 << index
            self._tops[segment["high"], segment["low"], segment["depth"]] |= bit
            self._stops[segment["depth"] + len(segment["turns"])] |= bit
            self._unfinished |= bit * segment["continues"]
            for turn in segment["turns"]:
                self._holders[turn["high"], turn["low"]] |= bit

    def walk(self):
        """Yield the nodes depth first. A start node other than the root is counted in the previous segment, not here."""
        stack = [
            (-1, *start_node, 0, members) for start_node, members in self._tops.items()
        ]
        node_no = 0
        while stack:
            parent_no, high, low, depth, words, members = stack.pop()
            ending_here = members & self._stops[depth]
            count = 0 if parent_no < 0 < depth else members.bit_count()
            id_lists = self._ids(ending_here & ~self._unfinished), self._ids(
                ending_here & self._unfinished
            )
            yield node_no, parent_no, high, low, depth, words, self._first(members)[
                "conv_id"
            ], count, *id_lists

            remaining = members ^ ending_here
            while remaining:
                segment = self._first(remaining)
                turn = segment["turns"][depth - segment["depth"]]
                child_members = members & self._holders[turn["high"], turn["low"]]
                stack.append(
                    (
                        node_no,
                        high ^ turn["high"],
                        low ^ turn["low"],
                        depth + 1,
                        turn["words"],
                        child_members,
                    )
                )
                remaining ^= child_members
            node_no += 1

    def _first(self, bits):
        return self._stretches[(bits & -bits).bit_length() - 1]

    def _ids(self, bits):
        ids = []
        while bits:
            ids.append(self._first(bits)["conv_id"])
            bits &= bits - 1
        return ids


def sum_subtrees(nodes):
    """Compute one shard's partial totals per node: the child count and the subtree sums of `leaves` and `saved`."""
    nodes = nodes.sort_by("node_no")
    parents = nodes["parent_no"].to_numpy()
    is_owned = nodes["is_owned"].to_numpy()
    subtree_sizes = [1] * (len(nodes) + 1)
    for node_no, parent_no in zip(reversed(range(len(nodes))), parents[::-1].tolist()):
        subtree_sizes[parent_no] += subtree_sizes[node_no]

    def sum_over_subtree(column):
        """Sum a column over each subtree using prefix sums, since subtrees are contiguous in depth-first order."""
        prefix_sums = sizes_to_offsets(nodes[column].to_numpy())
        return (
            prefix_sums[np.arange(len(nodes)) + subtree_sizes[:-1]] - prefix_sums[:-1]
        ) * (nodes["members"].to_numpy() > 0)

    return pa.table(
        {name: nodes[name] for name in ("conv_id", "depth", "n_convs", "words")}
        | {
            "parent_conv_id": nodes["conv_id"].take(
                pa.array(parents, mask=parents < 0)
            ),
            "n_children": np.bincount(
                parents[is_owned & (parents >= 0)], minlength=len(nodes)
            ),
            "n_leaves": sum_over_subtree("leaves"),
            "saved_tokens": sum_over_subtree("saved"),
        }
    )


def digest_lists(batches):
    """Hash each node's comma-separated id list incrementally from consecutive chunks, without concatenating them."""
    rows = (
        row
        for batch in batches
        for row in zip(*(column.to_pylist() for column in batch.columns))
    )
    buffer = []
    for (conv_id, depth), chunks in groupby(rows, lambda row: row[:2]):
        digest = sha256(next(chunks)[2])
        for *_, chunk in chunks:
            digest.update(b"," + chunk)
        buffer.append(
            {"conv_id": conv_id, "depth": depth, "ends_sha256": digest.hexdigest()}
        )
        if len(buffer) == _DIGESTS_PER_BATCH:
            yield pa.RecordBatch.from_pylist(buffer)
            buffer = []
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer)
