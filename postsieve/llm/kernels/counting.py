"""The exchange round that aggregates per-chunk key counts into corpus-wide totals."""

import numpy as np

from postsieve.llm.kernels.parcels import assign_buckets, build_records, unpack_packets

# Each chunk sends its distinct keys in ascending order. Totals saturate at the uint32 maximum.
COUNT_DTYPE = np.dtype([("key", "u8"), ("count", "u4")])
_TOTAL_DTYPE = np.dtype([("count", "u4")])


def add_counts(records, senders):
    """Sum counts by key and reply with only the totals, in key order, to each chunk that shares a key with another."""
    key_indices = np.unique(records["key"], return_inverse=True)[1]
    totals = np.minimum(
        np.bincount(key_indices, records["count"]), np.iinfo(np.uint32).max
    )[key_indices]
    needs_reply = np.isin(senders, senders[totals > records["count"]])
    return needs_reply, build_records(_TOTAL_DTYPE, count=totals[needs_reply])


def resolve_corpus_counts(keys, counts, replies, buckets):
    """Return corpus-wide totals for a chunk's keys, keeping the local counts for buckets that sent no reply."""
    totals, senders = unpack_packets(replies, _TOTAL_DTYPE)
    counts = counts.copy()
    counts[np.isin(assign_buckets(keys, buckets), senders)] = totals["count"]
    return counts
