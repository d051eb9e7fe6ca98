"""Vectorized spot signature (SpotSigs) extraction, and Jaccard similarity between signature sets."""

from base64 import b64encode

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from postsieve.llm.kernels.arrays import GOLDEN_RATIO_64, changes, mix
from postsieve.llm.kernels.words import (
    ALPHANUMERIC_TABLE,
    Words,
    texts_to_bytes,
    iter_text_slices,
)

# Characters of scripts written without spaces, and non-ASCII punctuation and whitespace.
_IDEOGRAPH_PATTERN = r"[\p{Han}\p{Hiragana}\p{Katakana}]"
_UNICODE_SEPARATOR_PATTERN = r"[^\x00-\x7f\p{L}\p{M}\p{N}\p{S}]"


def _words(texts):
    texts = pc.utf8_lower(texts)
    # Skip the regexes in the common case that the only non-ASCII characters are letters from U+00C0 to U+02FF.
    if texts_to_bytes(texts)[0].translate(
        None, bytes([*range(0xC2), *range(0xC3, 0xCC)])
    ):
        texts = pc.replace_substring_regex(
            pc.replace_substring_regex(texts, _UNICODE_SEPARATOR_PATTERN, " "),
            _IDEOGRAPH_PATTERN,
            r" \0 ",
        )
    return Words(texts, ALPHANUMERIC_TABLE)


def hash_common_words(common_words):
    return np.unique(_words(pa.array(common_words, pa.string())).hashes())


def signatures(texts, common, chain, distance, prose_share):
    """Return (text index, signature) arrays with one entry per anchor word.

    A signature hashes the anchor and the `chain` content words that follow it at intervals of `distance`.
    """
    words = _words(texts)
    hashes = words.hashes()
    text_ids = words.text_numbers()
    is_common = pc.is_in(pa.array(hashes), pa.array(common)).to_numpy(
        zero_copy_only=False
    )
    is_prose = (
        np.bincount(text_ids[is_common], minlength=len(texts))
        > prose_share * words.counts
    )
    anchors = np.flatnonzero(is_common | ~is_prose[text_ids])

    content_hashes = np.append(hashes[~is_common], np.uint64(0))
    content_cumsum = np.cumsum(~is_common)
    position = content_cumsum[anchors] - 1
    end = content_cumsum[words.bounds[text_ids[anchors] + 1] - 1]
    sigs = hashes[anchors]
    for _ in range(chain):
        position += distance
        sigs = mix(
            sigs * GOLDEN_RATIO_64
            + content_hashes[np.where(position < end, position, -1)]
        )
    return text_ids[anchors], sigs


def compute_signature_sets(texts, signatures_of):
    """Return the sorted, deduplicated signatures of each text."""
    text_ids, all_sigs = signatures_of(texts)
    sorted_sigs = (
        np.sort(sigs)
        for sigs in np.split(
            all_sigs, np.searchsorted(text_ids, np.arange(1, len(texts)))
        )
    )
    return [sigs[changes(sigs)] for sigs in sorted_sigs]


def pack_sets(batches, signatures_of):
    """Replace each `text` with its distinct signatures, serialized as eight bytes each."""
    for batch in batches:
        for text_slice in iter_text_slices(batch["text"]):
            packed = [
                sigs.tobytes()
                for sigs in compute_signature_sets(
                    batch["text"][text_slice], signatures_of
                )
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][text_slice],
                    "text": pa.array(packed, pa.binary()),
                }
            )


def unpack_sets(packed):
    """Deserialize the output of `pack_sets` into (text index, signature) arrays."""
    data, offsets = texts_to_bytes(packed)
    return np.repeat(np.arange(len(packed)), np.diff(offsets) // 8), np.frombuffer(
        data, np.uint64
    )


def jaccard_similarity(left, right, threshold):
    """Return the Jaccard similarity of two sorted sets, or 0 if it is below `threshold`.

    The intersection is skipped when the set sizes alone rule out a match.
    """
    smaller, larger = sorted((left, right), key=len)
    if not len(larger):
        return 1.0
    if len(smaller) / len(larger) < threshold:
        return 0.0
    overlap = np.count_nonzero(
        larger.take(np.searchsorted(larger, smaller), mode="clip") == smaller
    )
    similarity = overlap / (len(left) + len(right) - overlap)
    return similarity if similarity >= threshold else 0.0


def compare_versions(batches, signatures_of, threshold):
    """Map (row, text, versions...) to (row, a fingerprint per text column, each version's similarity to the text)."""
    for batch in batches:
        for text_slice in iter_text_slices(batch.column(1)):
            row_ids, *texts = batch[text_slice].columns
            base, *versions = signature_sets = [
                compute_signature_sets(column, signatures_of) for column in texts
            ]
            fingerprints = [
                [b64encode(sigs.astype(">u8")).decode() for sigs in column]
                for column in signature_sets
            ]
            similarities = [
                [jaccard_similarity(a, b, threshold) for a, b in zip(base, column)]
                for column in versions
            ]
            columns = [row_ids, *fingerprints, *similarities]
            yield pa.record_batch(columns, names=[f"c{i}" for i in range(len(columns))])
