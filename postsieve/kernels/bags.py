"""Bag-of-words kernels that count and annotate each mail's terms within a partition to avoid a shuffle."""

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from postsieve.kernels.batches import split_into_lists


def count_ids(ids, lengths, terms, term_mask=None):
    """Count flattened indices into `terms`, split per mail by `lengths`, and return sorted lists of (term, n)."""
    id_bits = len(terms).bit_length()
    packed_keys = np.repeat(np.arange(len(lengths)) << id_bits, lengths) + ids
    packed_keys, counts = np.unique(
        packed_keys if term_mask is None else packed_keys.compress(term_mask[ids]),
        return_counts=True,
    )
    entries = pa.StructArray.from_arrays(
        [terms.take(packed_keys & ((1 << id_bits) - 1)), counts], ["term", "n"]
    )
    return split_into_lists(
        entries, np.bincount(packed_keys >> id_bits, minlength=len(lengths))
    )


def count_hashed_terms(word_lists, buckets):
    """Apply feature hashing to word lists and return sorted lists of (term, n), where term is the CRC32 hash bucket."""
    encoded = word_lists.flatten().dictionary_encode()
    bucket_ids = np.array(
        [
            zlib.crc32(word.encode()) % buckets
            for word in encoded.dictionary.to_pylist()
        ],
        int,
    )
    lengths = word_lists.value_lengths().to_numpy()
    return count_ids(
        bucket_ids[encoded.indices.to_numpy()],
        lengths,
        pa.array(np.arange(buckets, dtype=np.int32)),
    )


def look_up_terms(bags, lookup_table, fields, keep_unknown):
    """Join each bag's entries to `lookup_table` on term and select `fields` from the entry or the matching row."""
    terms, counts = bags.flatten().flatten()
    row_indices = pc.index_in(terms, lookup_table["term"])
    bag_fields = {"term": terms, "n": counts}
    entries = pa.StructArray.from_arrays(
        [
            bag_fields[f] if f in bag_fields else lookup_table[f].take(row_indices)
            for f in fields
        ],
        fields,
    )
    if keep_unknown:
        return split_into_lists(entries, bags.value_lengths().to_numpy())
    is_known = row_indices.is_valid()
    lengths = np.bincount(
        bags.value_parent_indices().filter(is_known).to_numpy(), minlength=len(bags)
    )
    return split_into_lists(entries.filter(is_known), lengths)


def build_sparse_vectors(indexed_bags, num_features):
    """Convert lists of (term_id, n, idf) to pairs of Spark sparse vectors: term counts and TF-IDF values."""
    term_ids, counts, idf = (
        field.to_numpy() for field in indexed_bags.flatten().flatten()
    )
    lengths = indexed_bags.value_lengths().to_numpy()
    shared_fields = [
        np.zeros(len(lengths), np.int8),
        np.full(len(lengths), num_features, np.int32),
        split_into_lists(term_ids, lengths),
    ]
    vectors = [
        pa.StructArray.from_arrays(
            [*shared_fields, split_into_lists(values, lengths)],
            ["type", "size", "indices", "values"],
        )
        for values in (counts.astype(float), counts * idf)
    ]
    return pa.StructArray.from_arrays(vectors, ["counts", "tfidf"])
