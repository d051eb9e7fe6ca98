import random
import unicodedata
from base64 import b64decode

import pytest
from pyspark.sql import functions as F

from postsieve.llm.fingerprints import SpotSigs
from tests.compare import assert_same_rows, collect_rows
from tests.llm.brute_force import find_connected_components, find_similar_pairs
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    generate_near_duplicate_corpus,
    generate_text,
    with_conflicting_columns,
)


def spaced(char):
    if unicodedata.name(char, "").startswith(
        ("CJK UNIFIED", "HIRAGANA LETTER", "KATAKANA LETTER")
    ):
        return f" {char} "
    return (
        char
        if char.isalnum() or (char > "\x7f" and unicodedata.category(char)[0] in "MS")
        else " "
    )


def expected_signatures(text, spot_sigs):
    words = "".join(map(spaced, (text or "").lower())).split()
    signatures = set()
    is_prose = sum(
        word in spot_sigs.common_words for word in words
    ) > spot_sigs.prose_share * len(words)
    for i, word in enumerate(words):
        if word in spot_sigs.common_words or not is_prose:
            content_words = [
                token for token in words[i + 1 :] if token not in spot_sigs.common_words
            ]
            signatures.add(
                (
                    word,
                    *content_words[spot_sigs.distance - 1 :: spot_sigs.distance][
                        : spot_sigs.chain
                    ],
                )
            )
    return signatures


@pytest.mark.parametrize(
    "spot_sigs", [SpotSigs(), SpotSigs(("the", "is"), 2, 2, 0.1), SpotSigs(())]
)
@pytest.mark.parametrize("threshold", [0, 0.6])
def test_fingerprints_and_similarity_match_brute_force(spark, spot_sigs, threshold):
    rows = generate_near_duplicate_corpus(originals=8)
    pairs = [
        (doc_id, text, other) for (doc_id, text), (_, other) in zip(rows, rows[1:])
    ]
    df = with_conflicting_columns(
        spark.createDataFrame(pairs, "doc_id bigint, text string, other string")
    )
    actual = {
        row.doc_id: row
        for row in spot_sigs.fingerprint(df, ["other"], threshold=threshold).collect()
    }
    for doc_id, *texts in pairs:
        left_sigs, right_sigs = (expected_signatures(text, spot_sigs) for text in texts)
        similarity = (
            len(left_sigs & right_sigs) / len(left_sigs | right_sigs)
            if left_sigs | right_sigs
            else 1
        )
        assert len(b64decode(actual[doc_id].fingerprint)) == 8 * len(left_sigs)
        assert (actual[doc_id].fingerprint == actual[doc_id].other_fingerprint) == (
            left_sigs == right_sigs
        )
        assert actual[doc_id].near_other == similarity * (similarity >= threshold)


def test_fingerprint_covers_full_text_and_ignores_navigation_menus(spark):
    rng = random.Random(4)
    long_text = generate_text(rng, 100_000)
    article = f"the {generate_text(rng, 60)} last three words"
    menus = [" | ".join(f"{site}{n}" for n in range(60)) for site in ("News", "Shop")]
    rows = [
        (1, long_text, f"{long_text} the end"),
        (2, f"{menus[0]} {article} {menus[0]}", f"{article.upper()}. {menus[1]}"),
    ]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, other string")
    similarities = dict(
        collect_rows(
            SpotSigs().fingerprint(df, ["other"]).select("doc_id", "near_other")
        )
    )
    assert 0.999 < similarities[1] < 1 and similarities[2] == 1


@pytest.mark.parametrize("particles", ["", "的了是"])
def test_cjk_text_similarity_scales_with_overlap(spark, particles):
    rng = random.Random(5)
    characters = [chr(0x5000 + n) for n in range(300)] + list(particles * 20)
    text, other = (
        "。".join("".join(rng.choices(characters, k=20)) for _ in range(100))
        for _ in range(2)
    )
    versions = [
        text[:1000] + "猫猫猫猫猫猫" + text[1006:],
        text[:1050] + other[1050:],
        other,
    ]
    df = spark.createDataFrame(
        [(n, text, v) for n, v in enumerate(versions)],
        "doc_id int, text string, v string",
    )
    similarities = [
        score
        for _, score in sorted(
            collect_rows(SpotSigs().fingerprint(df, ["v"])["doc_id", "near_v"])
        )
    ]
    assert (
        0.95 < similarities[0] < 1
        and 0.25 < similarities[1] < 0.4
        and similarities[2] == 0
    )


def test_preserves_null_and_duplicate_ids(spark):
    result_df = SpotSigs().fingerprint(
        documents(spark, [(None, None), (1, "..."), (1, "word"), (1, "word")])
    )
    assert_same_rows(
        result_df.select("doc_id", F.length("fingerprint")),
        [(None, 0), (1, 0), (1, 12), (1, 12)],
    )


@pytest.mark.parametrize("threshold", [0.44, 0.75, 1])
def test_length_partitioning_finds_all_similar_pairs(spark, threshold):
    rng = random.Random(6)
    words = generate_text(rng, 300).split()
    edited_prefixes = [
        apply_random_edits(rng, " ".join(words[:length]), 1)
        for length in range(10, 300, 7)
    ]
    rows = (
        generate_near_duplicate_corpus(originals=10)
        + list(enumerate(edited_prefixes, 10_000))
        + [(None, "one"), (10_000, edited_prefixes[0])]
    )
    ids = [doc_id for doc_id, _ in rows]
    signature_sets = [expected_signatures(text, SpotSigs()) for _, text in rows]
    expected = [
        (i, len(s), *group)
        for i, s, group in zip(
            ids,
            signature_sets,
            find_connected_components(
                ids, find_similar_pairs(signature_sets, threshold)
            ),
        )
    ]
    assert_same_rows(
        SpotSigs().near_duplicates(documents(spark, rows), threshold), expected
    )


def test_empty_input(spark):
    assert SpotSigs().fingerprint(documents(spark, [])).collect() == []
    assert SpotSigs().near_duplicates(documents(spark, [])).collect() == []
