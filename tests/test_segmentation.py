import math
from collections import Counter
from itertools import accumulate, product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from postsieve.kernels.batches import split_into_lists
from postsieve.kernels.lattice import (
    SEQUENTIAL_SPAN_THRESHOLD,
    segment_with_trie,
    index_lexicon,
)
from postsieve.operators.bags import bag_of_words
from postsieve.operators.segmentation import (
    BroadcastSegmenter,
    JoinSegmenter,
    build_han_segmenter,
)
from postsieve.plans.text import segment_with_new_words
from postsieve.sources.tables import Corpus
from tests.brute_force.basics import InMemoryCorpus, clean, segment_text, labeled
from tests.compare import collect_rows

LEXICON = {"研究": 10, "研究生": 5, "生命": 8, "命": 2, "起源": 6}
ALPHABET = "一丁七龥"


def segment_texts(texts, freqs):
    words = pa.array(list(freqs), pa.string())
    total_freq = sum(freqs.values()) or 1
    terms, model = index_lexicon(
        words,
        list(freqs.values()),
        total_freq,
        pa.array(sorted(set(ALPHABET).union(*texts))),
    )
    term_ids, sizes = segment_with_trie(pa.array(texts, pa.string()), *model)
    return split_into_lists(terms.take(term_ids), sizes).to_pylist()


@pytest.mark.parametrize(
    "freqs, words",
    [
        (LEXICON, "研究 生命 起源"),
        (LEXICON, "研究生"),
        (LEXICON, "研究 猫"),
        ({"一": 2, "一一": 1}, "一 一 一"),
        ({"一": 4, "一一": 2, "丁": 2}, "一一 一一 一"),
        ({"一丁": 1, "丁七": 1000}, "一丁 七"),
    ],
    ids=[
        "not greedy",
        "whole word",
        "unknown character",
        "short words win",
        "tie",
        "a word starts here",
    ],
)
def test_known_segmentations(freqs, words):
    text = words.replace(" ", "")
    assert (
        segment_texts([text], freqs) == [words.split()] == [segment_text(text, freqs)]
    )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.text(ALPHABET, max_size=30), max_size=6),
    st.dictionaries(
        st.text(ALPHABET, min_size=1, max_size=5),
        st.sampled_from([1, 2, 4, 8]),
        max_size=12,
    ),
)
def test_batch_segmentation_matches_per_text_reference(texts, freqs):
    assert segment_texts(texts, freqs) == [segment_text(text, freqs) for text in texts]


@pytest.mark.parametrize(
    "n_texts",
    [
        2,
        SEQUENTIAL_SPAN_THRESHOLD - 1,
        SEQUENTIAL_SPAN_THRESHOLD,
        3 * SEQUENTIAL_SPAN_THRESHOLD,
    ],
)
def test_texts_without_split_points_match_reference_at_any_batch_size(n_texts):
    freqs = {"一": 4, "丁": 2, "一一": 2, "一丁": 1, "丁一": 8, "一一丁": 1}
    texts = [("一一丁一" * 20)[n : 3 * n + 9] for n in range(n_texts)]
    assert segment_texts(texts, freqs) == [segment_text(text, freqs) for text in texts]


def test_long_text_without_split_points_is_segmented_as_one_span():
    assert segment_texts(["一" * 20_001], {"一一": 5, "一": 1}) == [
        ["一一"] * 10_000 + ["一"]
    ]


def test_bag_of_words_returns_term_counts_in_code_point_order(spark):
    word_lists = [
        list(words)
        for size in range(5)
        for words in product(["", "a", "ab", "b", "𐐨", "ｚ"], repeat=size)
    ]
    word_lists.append([str(n % 70_000) for n in range(200_000)])
    mails_df = spark.createDataFrame(
        enumerate(word_lists), "mail_id bigint, words array<string>"
    )
    bags = [
        bag
        for _, bag in sorted(
            collect_rows(mails_df.select("mail_id", bag_of_words(F.col("words"))))
        )
    ]
    expected = [sorted(Counter(words).items()) for words in word_lists]
    assert [[(entry["term"], entry["n"]) for entry in bag] for bag in bags] == expected


def test_large_lexicon_uses_join_segmenter_with_same_results(
    spark, odd_tables, request
):
    corpus = Corpus(spark, odd_tables)
    mails_df = corpus.mail("train").select("mail_id", "text")
    broadcast_segmenter = build_han_segmenter(corpus.lexicon)
    request.getfixturevalue("as_if_large")
    join_segmenter = build_han_segmenter(corpus.lexicon)
    assert (type(broadcast_segmenter), type(join_segmenter)) == (
        BroadcastSegmenter,
        JoinSegmenter,
    )
    assert sorted(collect_rows(join_segmenter.words(mails_df))) == sorted(
        collect_rows(broadcast_segmenter.words(mails_df))
    )


def test_lexicon_and_stop_list_load_from_text_files(spark, tmp_path):
    (tmp_path / "stop.txt").write_bytes("生命\r\n\n\u3000猫 \n起源".encode())
    (tmp_path / "words.txt").write_text(
        "".join(f"{word} {freq} n\n" for word, freq in LEXICON.items()), "utf-8"
    )
    corpus = Corpus(
        spark, str(tmp_path), str(tmp_path / "stop.txt"), str(tmp_path / "words.txt")
    )
    mails_df = spark.createDataFrame(
        [(1, "研究生命起源猫研究")], "mail_id long, text string"
    )
    assert collect_rows(
        build_han_segmenter(corpus.lexicon, corpus.stop_list).bags(mails_df)
    ) == [(1, [{"term": "研究", "n": 2}])]


def test_new_words_reduce_oov_characters_and_preserve_text(spark, sample_tables):
    reference = InMemoryCorpus(sample_tables)
    words_by_id = {
        row.mail_id: row.words.split()
        for row in segment_with_new_words(spark, sample_tables).collect()
    }
    assert {mail_id: "".join(words) for mail_id, words in words_by_id.items()} == {
        m.mail_id: clean(m.text) for m in reference.train
    }

    def count_oov_chars(word_lists):
        return sum(
            len(word) == 1 and word not in reference.freqs
            for words in word_lists
            for word in words
        )

    assert count_oov_chars(words_by_id.values()) < 0.5 * count_oov_chars(
        mail.words for mail in reference.train
    )


def test_segment_with_new_words_handles_mail_without_words(spark, bare_tables):
    assert sorted(collect_rows(segment_with_new_words(spark, bare_tables))) == [
        (1, "", 0),
        (2, "", 0),
    ]
