"""Byte-pair encoding (BPE) using a trie of distinct words, and decoding back to text."""

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from postsieve.llm.kernels.arrays import sizes_to_offsets, to_list_array, concat_ranges
from postsieve.llm.kernels.words import (
    NON_SPACE_TABLE,
    split_bytes,
    hash_bytes,
    texts_to_bytes,
)

# Texts are encoded in slices of about this many bytes. The next three constants limit each worker's caches.
SLICE_BYTES = 2 << 20
_MAX_KNOWN_BYTES = 32 << 20
_MAX_KNOWN_STEPS = 400_000
_SLOT_BITS = 22
# In UTF-8, every non-ASCII whitespace character has one of these as its second-to-last byte.
_UNICODE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)
# Matches a space followed by ASCII letters or lowercase letters from U+00DF to U+00FF, in UTF-8.
_PLAIN_SPAN_PATTERN = r"\A (?:[A-Za-z]|\xC3[\x9F-\xB6\xB8-\xBF])+\z"
_END_SYMBOL = 256


class Trie:
    """A trie of distinct, non-empty words, with branches stored in depth-first order.

    Each word diverges from the previous branch at some depth and ends in a leaf. A symbol is a byte value, plus 256 at
    a leaf.
    """

    def __init__(self, words):
        self.word_numbers = pc.sort_indices(words).to_numpy()
        data, offsets = texts_to_bytes(words.take(self.word_numbers))
        symbols = np.frombuffer(data, np.uint8).astype(np.int16)
        starts = offsets[:-1]
        lengths = np.diff(offsets)
        symbols[offsets[1:] - 1] += _END_SYMBOL
        min_lengths = np.minimum(lengths[1:], lengths[:-1])
        mismatches = np.flatnonzero(
            symbols[concat_ranges(starts[1:], min_lengths)]
            != symbols[concat_ranges(starts[:-1], min_lengths)]
        )
        pair_starts = sizes_to_offsets(min_lengths)[:-1]
        self._depths = np.append(
            0, mismatches[np.searchsorted(mismatches, pair_starts)] - pair_starts
        )[: len(words)]
        self._symbols = symbols[
            concat_ranges(starts + self._depths, lengths - self._depths)
        ]
        self._bounds = sizes_to_offsets(lengths - self._depths)
        self.height = int(lengths.max(initial=0))

    def branches(self):
        """Iterate depth-first over (shared prefix length, suffix symbols) for the words in `word_numbers`."""
        symbols = self._symbols.tolist()
        offsets = self._bounds.tolist()
        return zip(
            self._depths.tolist(),
            map(symbols.__getitem__, map(slice, offsets, offsets[1:])),
        )


class _TransitionTable(dict):
    """Lazy map from `previous * size + token` to the result of merging `token` after `previous`, or -1 for no merge.

    As merges are applied in rank order, the preceding encoding ends first in a single byte and then in progressively
    longer suffixes of `previous`. The token merges with the first such suffix whose merge with it ranks before the
    merge that consumes that suffix.
    """

    def __init__(self, merges, size):
        super().__init__()
        self.size, self.lengths = size, [1] * size
        self._merged = {}
        self._ranks = [-1] * size
        self._rights = [-1] * size
        for rank, (left, right, merged) in enumerate(merges.tolist()):
            self._merged[left * size + right] = merged
            self._ranks[merged], self._rights[merged] = rank, right
            self.lengths[merged] = self.lengths[left] + self.lengths[right]

    def __missing__(self, key):
        (suffix, token), result, rank_limit = divmod(key, self.size), -1, self.size
        while suffix >= 0:
            merged = self._merged.get(suffix * self.size + token)
            if merged is not None and self._ranks[merged] < rank_limit:
                result = merged
            suffix, rank_limit = self._rights[suffix], self._ranks[suffix]
        if len(self) < _MAX_KNOWN_STEPS:
            self[key] = result
        return result


class Encoder:
    """Encodes texts as *spans*: independently encodable substrings, usually one word and its leading space."""

    def __init__(self, vocabulary):
        self._steps = _TransitionTable(vocabulary["merges"], len(vocabulary["tokens"]))
        self._symbol_ids = vocabulary["symbol_ids"]
        self._special_ids = vocabulary["special_ids"]
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._special = re.compile(b"|".join(map(re.escape, longest_first)) or b"(?!)")
        tokenizer = Tokenizer.from_str(vocabulary["rules"])
        self._normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._byte_of = vocabulary["byte_of"]
        self._plain_rule = vocabulary["plain_rule"]
        # Each hash slot holds the index of one cached span. Index 0 is the empty span, a sentinel that never occurs.
        self._slots = np.zeros(1 << _SLOT_BITS, np.int32)
        self._known = pa.array([b""], pa.large_binary())
        self._known_ids = pa.array([[]], pa.list_(pa.int32()))

    @classmethod
    def of(cls, broadcast):
        """Return this worker's encoder for a broadcast vocabulary, cached as long as the worker keeps the broadcast."""
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = cls(broadcast.value)
        return broadcast.value["encoder"]

    def encode(self, texts):
        """Return the concatenated token ids of all texts and the offsets of each text."""
        data, offsets = texts_to_bytes(texts)
        span_offsets = self._cuts(data, offsets)
        spans = split_bytes(data, span_offsets).dictionary_encode()
        encoded = self._recall_or_encode(spans.dictionary).take(spans.indices)
        return (
            encoded.values.to_numpy(),
            encoded.offsets.to_numpy()[np.searchsorted(span_offsets, offsets)],
        )

    def encode_words(self, words):
        """Return the token ids of each distinct word.

        The state at a trie node is the last token in the encoding of its prefix. Dropping that token leaves the
        encoding of a shorter prefix, so the rest is recovered by backtracking through the states on the path to the
        root. A prefix shared by many words is therefore encoded only once.
        """
        trie = Trie(words)
        transitions = self._steps
        size = self._steps.size
        lengths = self._steps.lengths
        last_tokens = [-1] * (trie.height + 1)
        symbol_ids = self._symbol_ids
        reversed_ids = []
        ends = [0]
        for depth, symbols in trie.branches():
            for symbol in symbols:
                token, start = symbol_ids[symbol], depth
                depth += 1
                while (
                    start
                    and (merged := transitions[last_tokens[start] * size + token]) >= 0
                ):
                    token, start = merged, depth - lengths[merged]
                last_tokens[depth] = token
            while depth:
                reversed_ids.append(token := last_tokens[depth])
                depth -= lengths[token]
            ends.append(len(reversed_ids))
        encodings = to_list_array(
            np.array(reversed_ids[::-1], np.int32),
            len(reversed_ids) - np.array(ends[::-1]),
        )
        return encodings.take(np.argsort(trie.word_numbers[::-1]))

    def _cuts(self, data, offsets):
        """Return span boundaries: after each word, between a letter and a period or comma, around special tokens."""
        values = np.frombuffer(data, np.uint8)
        in_word = np.frombuffer(data.translate(NON_SPACE_TABLE), bool)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_punct = (values == ord(".")) | (values == ord(","))
        is_letter = (values >= ord("a")) & (values <= ord("z"))
        is_boundary[1:-1] = (in_word[:-1] > in_word[1:]) | (
            is_letter[:-1] & is_punct[1:]
        )
        after_multibyte = np.flatnonzero(is_boundary[1:] & (values >= 0x80)) + 1
        is_boundary[after_multibyte] = ~np.isin(
            values[after_multibyte - 2], _UNICODE_SPACE_BYTES
        )
        if self._special.search(data):
            for start, stop in zip(offsets.tolist(), offsets[1:].tolist()):
                for match in self._special.finditer(data, start, stop):
                    is_boundary[match.start() : match.end()] = False
                    is_boundary[list(match.span())] = True
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _recall_or_encode(self, spans):
        data, offsets = texts_to_bytes(spans)
        slots = hash_bytes(data, offsets[:-1], offsets[1:]) >> np.uint64(
            64 - _SLOT_BITS
        )
        cache_indices = self._slots[slots]
        is_miss = pc.not_equal(self._known.take(cache_indices), spans).to_numpy(
            zero_copy_only=False
        )
        cached_ids = self._known_ids.take(cache_indices[~is_miss])
        missed_spans = spans.filter(is_miss)
        encoded = self._encode_spans(missed_spans)
        miss_indices = np.cumsum(is_miss) - 1
        if self._known.nbytes + self._known_ids.nbytes < _MAX_KNOWN_BYTES:
            self._slots[slots[cache_indices == 0]] = (
                len(self._known) + miss_indices[cache_indices == 0]
            )
            self._known = pa.concat_arrays([self._known, missed_spans])
            self._known_ids = pa.concat_arrays([self._known_ids, encoded])
            pa.default_memory_pool().release_unused()
        order = np.where(
            is_miss, len(cached_ids) + miss_indices, np.cumsum(~is_miss) - 1
        )
        return pa.concat_arrays([cached_ids, encoded]).take(order)

    def _encode_spans(self, spans):
        """Encode spans. Most are a space plus plain letters, which form one word and take a vectorized fast path."""
        keep_space, lowercase = self._plain_rule
        is_plain = pc.match_substring_regex(spans, _PLAIN_SPAN_PATTERN).to_numpy(
            zero_copy_only=False
        )
        plain = pc.binary_replace_slice(
            spans.filter(is_plain), 0, 1, b" " * keep_space
        ).cast(pa.large_string())
        other_words, counts = self._split_spans(spans.filter(~is_plain))
        words = pa.concat_arrays(
            [
                (pc.ascii_lower(plain) if lowercase else plain).cast(other_words.type),
                other_words,
            ]
        )
        words = words.dictionary_encode()
        encoded = self.encode_words(words.dictionary).take(words.indices)
        offsets = np.append(
            np.arange(len(plain)), len(plain) + sizes_to_offsets(counts)
        )
        span_indices = (
            np.where(is_plain, np.cumsum(is_plain), len(plain) + np.cumsum(~is_plain))
            - 1
        )

        special_indices = (
            pc.index_in(spans, pa.array(self._special_ids, spans.type))
            .fill_null(-1)
            .to_numpy()
        )
        special_ids = pa.array(
            [[token] for token in self._special_ids.values()], pa.list_(pa.int32())
        )
        encodings = pa.concat_arrays(
            [
                to_list_array(encoded.values, encoded.offsets.to_numpy()[offsets]),
                special_ids,
            ]
        )
        return encodings.take(
            np.where(special_indices < 0, span_indices, len(spans) + special_indices)
        )

    def _split_spans(self, spans):
        """Normalize and pre-tokenize spans, returning all their words and the word count of each span."""
        words, counts = [], []
        for span in spans.cast(pa.large_string()).to_numpy(zero_copy_only=False):
            pre_tokens = self._split(self._normalize(span))
            words += [word for word, _ in pre_tokens]
            counts.append(len(pre_tokens))
        data = "".join(words).translate(self._byte_of).encode("latin-1")
        return split_bytes(
            data, sizes_to_offsets(np.fromiter(map(len, words), np.int64))
        ), np.array(counts, np.int64)


def decode(vocabulary, ids, offsets):
    """Decode each sequence of token ids to text, skipping out-of-vocabulary ids and replacing invalid UTF-8."""
    tokens = vocabulary["tokens"]
    is_valid = (ids >= 0) & (ids < len(tokens))
    if not is_valid.all():
        ids = ids[is_valid]
        offsets = sizes_to_offsets(is_valid)[offsets]
    joined = pc.binary_join(
        to_list_array(tokens.take(ids), offsets), vocabulary["separator"]
    )
    try:
        return joined.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )
