import json
import random
import struct
from hashlib import sha256
from itertools import product
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from postsieve.llm.bpe import parse_vocabulary
from postsieve.llm.kernels import bpe
from postsieve.llm.queries import (
    BYTE_TOKENIZER,
    WORD_TOKENIZER,
    read_table,
    token_counts,
    build_token_report,
)
from tests.compare import assert_same_rows, collect_rows, format_schema
from tests.llm.corpora import EDGE_CASE_TEXTS, documents

EDGE_CASE_FRAGMENTS = [
    *"a b e s t ll ' 's 'T . , ... ! 1 23 é e\u0301 \u0301 İ ß ẞ Σ ΟΔΟΣ ǅ 发 😀 \u200d ² ½ < | > _ \0 \x1c \u0338".split(
        " "
    ),
    *[
        " ",
        "  ",
        "\n",
        "\r\n",
        "\t",
        "\v",
        "\x85",
        "\xa0",
        "\u1680",
        "\u2003",
        "\u2028",
        "\u205f",
        "\u3000",
        "\u180e",
    ],
    *["<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>", "<|endof", "text|>", "</w>"],
]


@pytest.fixture(scope="module", params=[WORD_TOKENIZER, BYTE_TOKENIZER])
def assert_as_the_library(request, tokenizer_folder):
    path = Path(tokenizer_folder, request.param)
    reference = Tokenizer.from_file(str(path))
    vocabulary = parse_vocabulary(json.loads(path.read_text("utf-8")))
    encoder = bpe.Encoder(vocabulary)

    def assert_matches_reference(texts):
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        expected = [
            reference.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])
        ] == expected
        assert bpe.decode(vocabulary, ids, offsets).to_pylist() == [
            reference.decode(token_ids, False) for token_ids in expected
        ]

    return assert_matches_reference


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3), max_size=14
        ).map("".join),
        max_size=6,
    )
)
def test_matches_reference_on_edge_case_texts(assert_as_the_library, texts):
    assert_as_the_library(texts)


def test_matches_reference_on_short_words_and_long_runs(assert_as_the_library):
    words = [
        "".join(letters)
        for length in range(1, 7)
        for letters in product("aehl", repeat=length)
    ]
    runs = [
        unit * repeats
        for unit in ("a", "ha", "!", "-", "0", " ", "😀")
        for repeats in (*range(1, 40), 3001)
    ]
    assert_as_the_library(
        [
            " ".join(words),
            *runs,
            "".join(random.Random(1).choices("etaoinsh", k=50_000)),
        ]
    )


def test_matches_reference_on_basic_multilingual_plane(assert_as_the_library):
    assert_as_the_library(
        [
            f"a{chr(code)}b {chr(code)}  c"
            for code in range(0x10000)
            if not 0xD800 <= code < 0xE000
        ]
    )


def test_matches_reference_when_cache_is_full(assert_as_the_library, monkeypatch):
    monkeypatch.setattr(bpe, "_MAX_KNOWN_BYTES", 0)
    monkeypatch.setattr(bpe, "_MAX_KNOWN_STEPS", 0)
    for _ in range(2):
        assert_as_the_library(["Quizzically jinxed<|endoftext|> a quizzical jinx."])


def test_trie_traverses_shared_prefix_once():
    trie = bpe.Trie(pa.array([b"tease", b"team", b"tea", b"teas"], pa.large_binary()))
    branches = [
        (depth, bytes(symbol % 256 for symbol in symbols))
        for depth, symbols in trie.branches()
    ]
    assert branches == [
        (0, b"tea"),
        (2, b"am"),
        (3, b"s"),
        (3, b"se"),
    ] and trie.word_numbers.tolist() == [2, 1, 3, 0]


def test_rejects_unsupported_tokenizer_spec(tokenizer_folder):
    spec = json.loads(Path(tokenizer_folder, BYTE_TOKENIZER).read_text("utf-8"))
    with pytest.raises(ValueError, match="dropout"):
        parse_vocabulary(spec | {"model": spec["model"] | {"dropout": 0.1}})
    with pytest.raises(ValueError, match="after the merges"):
        parse_vocabulary(
            spec | {"model": spec["model"] | {"merges": spec["model"]["merges"][::-1]}}
        )


def test_encode_decode_round_trip(spark, byte_tokenizer):
    rows = [
        *enumerate(EDGE_CASE_TEXTS + EDGE_CASE_FRAGMENTS),
        (None, "no id"),
        (1, "twice"),
        (1, "twice"),
    ]
    decoded_df = byte_tokenizer.decode(byte_tokenizer.encode(documents(spark, rows)))
    assert_same_rows(decoded_df, [(doc_id, text or "") for doc_id, text in rows])


def test_decode_skips_unknown_ids_and_replaces_invalid_utf8(spark, byte_tokenizer):
    rows = [(1, None), (2, [64, None, -5, 10**6, 65]), (3, [127])]
    encoded_df = spark.createDataFrame(rows, "doc_id int, ids array<int>")
    assert_same_rows(
        byte_tokenizer.decode(encoded_df), [(1, ""), (2, "ab"), (3, "\ufffd")]
    )


def expected_report(rows, tokenizer_folder):
    reference = Tokenizer.from_file(str(Path(tokenizer_folder, WORD_TOKENIZER)))
    for doc_id, text in rows:
        ids = reference.encode(text or "", add_special_tokens=False).ids
        digests = (
            sha256(data)
            for data in (
                struct.pack(f"<{len(ids)}I", *ids),
                reference.decode(ids, False).encode(),
            )
        )
        yield doc_id, len(ids), *(digest.hexdigest() for digest in digests)


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(None, None)],
        [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (9, "long " * 1_500_000)],
    ],
)
def test_token_report_on_edge_case_rows(spark, tokenizer_folder, rows):
    assert_same_rows(
        build_token_report(documents(spark, rows)).drop("ids"),
        expected_report(rows, tokenizer_folder),
    )


def test_token_report_on_sample_tables(spark, sample_tables, tokenizer_folder):
    report_df = token_counts(spark, sample_tables)
    rows = collect_rows(
        read_table(spark, sample_tables, "documents").select("doc_id", "text")
    )
    assert (
        format_schema(report_df)
        == "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    )
    assert_same_rows(report_df, expected_report(rows, tokenizer_folder))
