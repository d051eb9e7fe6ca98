"""Byte-pair encoding and decoding using a tokenizer file from the `tokenizers` library.

Each task inserts its distinct unseen words into a trie and traverses it depth first, so a shared prefix is encoded only
once. `tokenizers` is used only to normalize and pre-tokenize those words, so that its Unicode tables apply. No shuffle
is needed, and only the vocabulary is broadcast.
"""

import json
import os
from dataclasses import dataclass
from hashlib import sha256
from itertools import product
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from postsieve.llm.kernels.arrays import sizes_to_offsets, to_list_array, iter_slices
from postsieve.llm.kernels.bpe import SLICE_BYTES, Encoder, decode
from postsieve.llm.kernels.words import iter_text_slices
from postsieve.operators.joins import get_broadcast_limit

# Byte-level vocabularies map these bytes to the same code point, and all others to code points starting at U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CODE_POINT_TO_BYTE = {byte: byte for byte in _PRINTABLE_BYTES} | dict(
    enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)), 0x100)
)


@dataclass(frozen=True)
class BpeTokenizer:
    """A byte-level BPE tokenizer with an optional end-of-word suffix. Pre-tokens must not contain a space after text."""

    vocabulary: Broadcast

    @classmethod
    def load(
        cls, spark: SparkSession, name: str, folder: str | None = None
    ) -> "BpeTokenizer":
        """Load a tokenizer JSON file from a local folder on the driver, which defaults to $TOKENIZER_DIR."""
        path = os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
        if os.path.getsize(path) > max(get_broadcast_limit(spark), 64 << 20):
            raise ValueError(f"{path} is too large to broadcast")
        with open(path, encoding="utf-8") as file:
            return cls(spark.sparkContext.broadcast(parse_vocabulary(json.load(file))))

    @property
    def size(self) -> int:
        return len(self.vocabulary.value["tokens"])

    def special_id(self, token: str) -> int:
        return self.vocabulary.value["special_ids"][token.encode()]

    def encode(self, docs: DataFrame) -> DataFrame:
        """Encode each row to (doc_id, ids). Null text yields no ids; special tokens in the text map to their own ids."""
        vocabulary = self.vocabulary

        def encode_batches(batches):
            for batch in batches:
                for row_slice in iter_text_slices(batch["text"], SLICE_BYTES):
                    ids, offsets = Encoder.of(vocabulary).encode(
                        batch["text"][row_slice]
                    )
                    yield pa.record_batch(
                        {
                            "doc_id": batch["doc_id"][row_slice],
                            "ids": to_list_array(ids, offsets),
                        }
                    )

        return _select_texts(docs).mapInArrow(
            encode_batches, "doc_id bigint, ids array<int>"
        )

    def decode(self, encoded_df: DataFrame) -> DataFrame:
        """Decode (doc_id, ids) rows to (doc_id, text). Null and unknown ids are skipped; special tokens are kept."""
        vocabulary = self.vocabulary

        def decode_batches(batches):
            for batch in batches:
                counts = batch["ids"].value_lengths().fill_null(0).to_numpy()
                for row_slice in iter_slices(counts, SLICE_BYTES // 4):
                    ids = batch["ids"][row_slice].flatten().fill_null(-1).to_numpy()
                    texts = decode(
                        vocabulary.value, ids, sizes_to_offsets(counts[row_slice])
                    )
                    yield pa.record_batch(
                        {"doc_id": batch["doc_id"][row_slice], "text": texts}
                    )

        ids_df = encoded_df.select(
            F.col("doc_id").cast("bigint"), F.col("ids").cast("array<int>")
        )
        return ids_df.mapInArrow(decode_batches, "doc_id bigint, text string")

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Encode and decode in one pass, returning doc_id, ids, ids_sha256 (over little-endian uint32 ids) and decoded.

        The output has one row per input row, regardless of doc_id, so empty input gives empty output. Null text is
        treated as empty and other columns are ignored. Consecutive rows with identical text, such as upsampled documents
        in a mix, are encoded once. A very long text is not split and needs about 30 times its size in memory.
        """
        vocabulary = self.vocabulary

        def round_trip_batches(batches):
            for batch in batches:
                for row_slice in iter_text_slices(batch["text"], SLICE_BYTES):
                    runs = pc.run_end_encode(batch["text"][row_slice])
                    ids, offsets = Encoder.of(vocabulary).encode(runs.values)
                    digests = [
                        sha256(doc_tokens).hexdigest()
                        for doc_tokens in np.split(ids.astype("<u4"), offsets[1:-1])
                    ]
                    columns = (
                        to_list_array(ids, offsets),
                        digests,
                        decode(vocabulary.value, ids, offsets),
                    )
                    per_run = pa.record_batch(
                        list(columns), names=["ids", "ids_sha256", "decoded"]
                    )
                    per_row = per_run.take(
                        np.repeat(
                            np.arange(len(per_run)), np.diff(runs.run_ends, prepend=0)
                        )
                    )
                    yield per_row.add_column(0, "doc_id", batch["doc_id"][row_slice])

        return _select_texts(docs).mapInArrow(
            round_trip_batches,
            "doc_id bigint, ids array<int>, ids_sha256 string, decoded string",
        )


def parse_vocabulary(spec: dict) -> dict:
    """Parse a tokenizer spec into the plain data that tasks need, rejecting features the trie encoder does not support."""
    model = spec["model"]
    added_tokens = spec["added_tokens"]
    decoder = (spec["decoder"] or {}).get("type")
    unsupported = [
        name
        for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
        if model.get(name)
    ]
    unsupported += [
        name
        for name in ("single_word", "lstrip", "rstrip", "normalized")
        if any(t[name] for t in added_tokens)
    ]
    if model["type"] != "BPE" or "ByteLevel" not in json.dumps(spec["pre_tokenizer"]):
        unsupported.append("a model other than byte-level BPE")
    if decoder not in (None, "ByteLevel"):
        unsupported.append(f"the decoder {decoder}")
    if unsupported:
        raise ValueError(f"this tokenizer uses {', '.join(unsupported)}")

    token_to_id = model["vocab"]
    suffix = model.get("end_of_word_suffix") or ""
    alphabet = [
        chr(code) for code in sorted(_CODE_POINT_TO_BYTE, key=_CODE_POINT_TO_BYTE.get)
    ]
    symbol_ids = [
        token_to_id[char + ending] for ending in ("", suffix) for char in alphabet
    ]
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    merges = [
        (token_to_id[left], token_to_id[right], token_to_id[left + right])
        for left, right in pairs
    ]
    defined_ids = set(symbol_ids)
    for left, right, merged in merges:
        if left not in defined_ids or right not in defined_ids or merged in defined_ids:
            raise ValueError(
                "every token must be made by one merge, after the merges that make its parts"
            )
        defined_ids.add(merged)

    def to_bytes(token: str) -> bytes:
        return _token_to_bytes(token) if decoder else token.encode()

    special_ids = {token["content"].encode(): token["id"] for token in added_tokens}
    id_to_bytes = {
        token_id: to_bytes(token) for token, token_id in token_to_id.items()
    } | {i: t for t, i in special_ids.items()}
    rules_json = json.dumps(
        spec | {"added_tokens": [], "model": model | {"vocab": {}, "merges": []}}
    )
    return {
        "tokens": pa.array(
            [id_to_bytes[token_id] for token_id in range(len(id_to_bytes))], pa.binary()
        ),
        "separator": b"" if decoder else b" ",
        "merges": np.array(merges, np.int32).reshape(-1, 3),
        "symbol_ids": symbol_ids,
        "special_ids": special_ids,
        "byte_of": _CODE_POINT_TO_BYTE,
        "rules": rules_json,
        "plain_rule": _plain_rule(Tokenizer.from_str(rules_json)),
    }


def _plain_rule(tokenizer: Tokenizer) -> tuple[bool, bool]:
    """Detect whether the tokenizer keeps the leading space of an alphabetic word, and whether it lowercases the word."""
    sample = f"Ab {ascii_letters}, CDßéÿ."
    pre_tokens = tokenizer.pre_tokenizer.pre_tokenize_str(
        tokenizer.normalizer.normalize_str(sample) if tokenizer.normalizer else sample
    )
    for keeps_space, lowercases in product((False, True), repeat=2):
        expected = [
            "Ab",
            " " * keeps_space + ascii_letters,
            ",",
            " " * keeps_space + "CDßéÿ",
            ".",
        ]
        if [_token_to_bytes(word) for word, _ in pre_tokens] == [
            (word.lower() if lowercases else word).encode() for word in expected
        ]:
            return keeps_space, lowercases
    raise ValueError("this tokenizer's words are not whole runs of letters")


def _token_to_bytes(token: str) -> bytes:
    return token.translate(_CODE_POINT_TO_BYTE).encode("latin-1")


def _select_texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
