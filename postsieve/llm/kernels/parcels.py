"""Batch small fixed-size records into packets, so that records with the same destination are shuffled as one row.

When there are too many senders and destinations to fill a packet per pair, both are split into groups of `fanout` and
records are routed through one hub per pair of groups. Relayed records include their own sender and destination, and
their packets have a non-zero `relayed_width`.
"""

import numpy as np
import pyarrow as pa

from postsieve.llm.kernels.arrays import changes, concat_ranges
from postsieve.llm.kernels.words import split_bytes, texts_to_bytes

_PACKET_SCHEMA = pa.schema(
    dict.fromkeys(("destination", "sender", "relayed_width"), pa.int32())
    | {"records": pa.binary()}
)


def build_records(layout, **fields):
    """Build a NumPy structured array with dtype `layout` from one array per field."""
    records = np.zeros(len(next(iter(fields.values()))), layout)
    for name, values in fields.items():
        records[name] = values
    return records


def assign_buckets(keys, buckets):
    """Range-partition the keys into equal-width buckets."""
    return ((keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(
        np.int32
    )


def route_records(records, destinations, sender, fanout):
    """Pack records into packets addressed directly to their destinations if `fanout` is 0, or otherwise to hubs."""
    if not fanout:
        return pack(records, destinations, sender)
    layout = _routed_dtype(records.itemsize)
    routed = build_records(
        layout,
        record=records.view(layout["record"]),
        destination=destinations,
        sender=sender,
    )
    return pack(
        routed,
        sender // fanout * fanout + destinations // fanout,
        sender,
        records.itemsize,
    )


def relay(key, packets):
    """Forward a hub's records to their final destinations. Used as a Spark grouped map function."""
    width = packets["relayed_width"][0].as_py()
    routed = _decode_records(packets, _routed_dtype(width))[0]
    return pack(routed, routed["destination"], key[0].as_py(), width)


def unpack_packets(packets, layout):
    """Return all records in the packets, ordered by sender, along with each record's sender."""
    if not len(packets) or not packets["relayed_width"][0].as_py():
        return _decode_records(packets, layout)
    routed = _decode_records(packets, _routed_dtype(layout.itemsize))[0]
    return routed["record"].copy().view(layout), routed["sender"]


def _routed_dtype(width):
    return np.dtype([("record", f"V{width}"), ("destination", "i4"), ("sender", "i4")])


def pack(records, destinations, sender, relayed_width=0):
    """Serialise records into one row per destination, preserving their order within each row."""
    order = np.argsort(
        destinations.astype(np.min_scalar_type(destinations.max(initial=0))),
        kind="stable",
    )
    destinations = destinations[order]
    rows = records.view(np.uint8).reshape(-1, records.itemsize).take(order, axis=0)
    starts = np.flatnonzero(changes(destinations))
    data = np.empty(rows.size, np.uint8)
    offsets = np.append(starts, len(rows)) * records.itemsize
    for column, indices in zip(
        rows.T, _byte_shuffle_indices(offsets, records.itemsize)
    ):
        data[indices] = column
    payloads = split_bytes(data, offsets).cast(pa.binary())
    header_columns = (np.full(len(starts), value) for value in (sender, relayed_width))
    return pa.table(
        [destinations[starts], *header_columns, payloads], schema=_PACKET_SCHEMA
    )


def _decode_records(packets, layout):
    packets = packets.sort_by("sender")
    data, offsets = texts_to_bytes(packets["records"])
    rows = np.empty((len(data) // layout.itemsize, layout.itemsize), np.uint8)
    for column, indices in zip(rows.T, _byte_shuffle_indices(offsets, layout.itemsize)):
        column[:] = np.frombuffer(data, np.uint8).take(indices)
    return rows.ravel().view(layout), np.repeat(
        packets["sender"].to_numpy(), np.diff(offsets) // layout.itemsize
    )


def _byte_shuffle_indices(offsets, width):
    """Yield the indices of every record's first byte, then second byte, and so on. This grouping compresses well."""
    sizes = np.diff(offsets) // width
    indices = concat_ranges(offsets[:-1], sizes)
    strides = np.repeat(sizes, sizes)
    for _ in range(width):
        yield indices
        indices += strides


def ask(build_requests, buckets, fanout):
    """Return a Spark grouped map function that routes a chunk's request records to buckets by key."""

    def send_requests(key, chunk, *responses):
        records = build_requests(sort_chunk(chunk), *responses)
        return route_records(
            records, assign_buckets(records["key"], buckets), key[0].as_py(), fanout
        )

    return send_requests


def make_bucket_responder(handler, layout, fanout):
    """Return a Spark grouped map function that handles a bucket's requests and routes each response to its sender."""

    def send_responses(key, packets):
        records, senders = unpack_packets(packets, layout)
        answered, responses = handler(records, senders)
        return route_records(responses, senders[answered], key[0].as_py(), fanout)

    return send_responses


def sort_chunk(chunk):
    """Sort a chunk's rows deterministically, so every pass sees the same order regardless of shuffle order."""
    return chunk.sort_by([("doc_id", "ascending"), ("row_hash", "ascending")])
