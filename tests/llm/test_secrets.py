"""Tests for secret detection and redaction. All keys, tokens and passwords here are fake."""

import math
import random
import re
import time
from collections import Counter
from hashlib import sha256
from itertools import groupby, pairwise
from statistics import fmean, pvariance

import pytest
from pyspark.sql import functions as F

from postsieve.llm.queries import read_table, secret_report
from postsieve.llm.randomness import (
    ENCODINGS,
    randomness_statistics,
    select_significant_candidates,
)
from postsieve.llm.secrets import SECRET_KINDS, find_secrets, redact_secrets
from tests.compare import assert_same_rows, collect_rows, format_schema
from tests.llm.corpora import CONFLICTING_COLUMNS, EDGE_CASE_TEXTS, documents

TEXT_FRAGMENTS = [
    *"token|PassWord|passwd|secret|api_key|APIKEY|ſecret|=|:| = |'|\"| |\n|\t|😀|é|.|-|x|AKIA|0|f".split(
        "|"
    ),
    *[
        "0123456789abcde",
        "MADEUP0000000",
        "hunter2hunter",
        "q7Zk2VbN9xLp4RtY8wCe3HsD",
        'token="',
        "secret:",
    ],
]
IDENTIFIERS = """
    internationalization state-of-the-art-methods getElementsByTagName AbstractSingletonProxyFactoryBean
    usr/local/lib/python3/site-packages convertUtf8ToUtf16String MAX_RETRY_COUNT_HTTP2_CLIENT 2024-03-04T10-15-00-backup
    XMLHttpRequestUpload2 chapter12section4paragraph7 aB3aB3aB3aB3aB3aB3aB3aB3 ABCDEFGHIJKLMNOPQRSTUVWXYZ234567
    IMG_20240304_101500_HDR annual-report-2023-final-v2 test_user_can_login_with_2fa com/example/app/v2/MainActivity
""".split()


def find_base_spans(text, with_names=False):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = (
        (assignment_pattern, re.I | re.A, 2, 12),
        (r"AKIA[A-Z0-9]+", 0, 0, 18),
        (r"[0-9a-f]+", 0, 0, 16),
    )
    matches = [
        (match.start(0 if with_names else group), kind_index, match.end(group))
        for kind_index, (pattern, flags, group, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text or "", flags)
        if len(match[group]) >= min_length
    ]
    return [
        (start, end, SECRET_KINDS[kind_index])
        for start, kind_index, end in sorted(matches)
    ]


def compute_randomness_p_value(token):
    alphabet = next(
        symbols for symbols in ENCODINGS.values() if set(token) <= set(symbols)
    )
    n = len(token)

    def match_rate(pattern, symbols=alphabet):
        return len(re.findall(pattern, symbols)) / len(symbols)

    k = len(alphabet)
    counts = Counter(token)
    char_classes = ["[0-9]", "[a-z]", "[A-Z]", "[+/_-]"]
    uniformity_z = (
        sum((counts[s] - n / k) ** 2 / (n / k) for s in alphabet) - (k - 1)
    ) / math.sqrt(2 * (k - 1) * (1 - 1 / n))
    cells = filter(
        match_rate,
        [
            "[0-9]",
            "[aeiou]",
            "(?![aeiou])[a-z]",
            "[AEIOU]",
            "(?![AEIOU])[A-Z]",
            "[+/_-]",
        ],
    )
    pooled_chi2 = sum(
        n * (match_rate(cell, token) - match_rate(cell)) ** 2 / match_rate(cell)
        for cell in cells
    )
    runs = len(list(groupby(token, lambda s: (s.isdigit(), s.islower(), s.isupper()))))
    sum_p2, sum_p3 = (
        sum(match_rate(char_class) ** power for char_class in char_classes)
        for power in (2, 3)
    )
    runs = (runs - 1 - (n - 1) * (1 - sum_p2)) ** 2 / (
        (n - 1) * sum_p2 * (1 - sum_p2) + 2 * (n - 2) * (sum_p3 - sum_p2**2)
    )
    serial_corr = sum(
        a * b for a, b in pairwise(alphabet.index(s) - (k - 1) / 2 for s in token)
    ) / ((k**2 - 1) / 12)
    word_likeness = 0
    for ngram_pattern in (
        ["(?i)[etaoinsrhldc]"],
        ["(?i)(?![aeiou])[a-z]", "(?i)[aeiou]"],
        ["[A-Z]", "[a-z]", "[a-z]"],
    ):
        if q := math.prod(map(match_rate, ngram_pattern)):
            char_sets, n_positions = [
                set(re.findall(pattern, alphabet)) for pattern in ngram_pattern
            ], n - len(ngram_pattern) + 1
            observed = sum(
                all(token[pos + i] in chars for i, chars in enumerate(char_sets))
                for pos in range(n_positions)
            )
            variance = n_positions * q * (1 - q) - 2 * q**2 * sum(
                n_positions - shift for shift in range(1, len(ngram_pattern))
            )
            word_likeness += max(observed - n_positions * q, 0) ** 2 / variance
    z = math.sqrt(
        uniformity_z**2 + pooled_chi2 + runs + serial_corr**2 / (n - 1) + word_likeness
    ) - math.sqrt(7 + 1.5 * n)
    return 1 / (1 + math.exp(min(-1.5976 * z - 0.07056 * z**3, 700)))


def apply_benjamini_hochberg(candidates):
    """Return the (p, start, end) candidates selected by the weighted Benjamini-Hochberg procedure."""
    weights = [math.log(end - start) for _, start, end in candidates]
    weighted_p_values = [
        p / weight * fmean(weights) for (p, *_), weight in zip(candidates, weights)
    ]
    passing = [
        value
        for rank, value in enumerate(sorted(weighted_p_values), 1)
        if value <= 0.05 * rank / len(weighted_p_values)
    ]
    return [
        candidate
        for candidate, value in zip(candidates, weighted_p_values)
        if passing and value <= passing[-1]
    ]


def find_all_spans(text):
    tokens = [
        token
        for token in re.finditer(r"[\w+/-]{16,}", text or "", re.A)
        if re.search("[0-9]|[a-z][A-Z]", token[0])
    ]
    subtokens = [
        subtoken
        for token in tokens
        for subtoken in re.compile("[A-Za-z0-9]{16,}").finditer(text, *token.span())
    ]
    candidates = [
        (compute_randomness_p_value(text[slice(*span)]), *span)
        for span in {m.span() for m in tokens + subtokens}
    ]
    detected = find_base_spans(text) + [
        (start, end, "random") for _, start, end in apply_benjamini_hochberg(candidates)
    ]
    deduplicated = [
        s
        for s in detected
        if s[2] != "random"
        or not any(o != s and o[0] <= s[0] and s[1] <= o[1] for o in detected)
    ]
    return sorted(deduplicated, key=lambda span: (span[0], SECRET_KINDS.index(span[2])))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(9)
    random_texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.choice([3, 10, 40])))
        for _ in range(400)
    ]
    return dict(
        enumerate(
            EDGE_CASE_TEXTS
            + random_texts
            + ["".join(rng.choices(TEXT_FRAGMENTS, k=40_000)), "ab12" * 50_000]
        )
    )


@pytest.fixture(scope="module")
def spans(spark, texts):
    return {
        row.doc_id: list(map(tuple, row.spans))
        for row in find_secrets(documents(spark, texts.items())).collect()
    }


def test_known_pattern_spans_match_brute_force(texts, spans):
    assert {kind for doc_spans in spans.values() for *_, kind in doc_spans} == set(
        SECRET_KINDS
    )
    for doc_id, text in texts.items():
        assert [
            span for span in spans[doc_id] if span[2] != "random"
        ] == find_base_spans(text)
        assert spans[doc_id] == sorted(
            spans[doc_id], key=lambda span: (span[0], SECRET_KINDS.index(span[2]))
        )


def test_all_spans_match_reference_implementation(texts, spans):
    assert spans == {doc_id: find_all_spans(text) for doc_id, text in texts.items()}


def test_runtime_scales_linearly_with_blob_length(spark):
    def measure_seconds(length):
        blob = "".join(random.Random(1).choices(ENCODINGS["base64"], k=length))
        secrets_df = find_secrets(documents(spark, [(1, f"<img src='{blob}'>")]))
        start_time = time.perf_counter()
        assert collect_rows(secrets_df) == [
            (1, [{"start": 10, "end": 10 + length, "kind": "random"}])
        ]
        return time.perf_counter() - start_time

    assert 8 * measure_seconds(1 << 20) > measure_seconds(4 << 20)


def test_redaction_replaces_only_detected_spans(spark, texts, spans):
    def redact(doc_id, text):
        masked = {pos for start, end, _ in spans[doc_id] for pos in range(start, end)}
        return text and "".join(
            "#" * (pos - 1 not in masked) if pos in masked else char
            for pos, char in enumerate(text)
        )

    rows = [*texts.items(), (0, None)]
    redacted_df = redact_secrets(
        documents(spark, rows).withColumn("n_chars", F.lit(-1).cast("bigint")), "#"
    )
    expected = [(doc_id, redact(doc_id, text)) for doc_id, text in rows]
    assert_same_rows(
        redacted_df,
        [
            (i, text, None, *CONFLICTING_COLUMNS, len(text) if spans[i] else -1)
            for i, text in expected
        ],
    )


def test_detects_random_keys_but_not_identifiers(spark):
    rng = random.Random(5)
    encodings = [name for name in ENCODINGS if name != "hex"]
    keys = [
        "".join(rng.choices(ENCODINGS[name], k=n))
        for name in encodings
        for n in (24, 32, 64)
        for _ in range(60)
    ]
    lines = [
        f"😀 use {rng.choice(['', 'key_'])}{key}, not {rng.choice(IDENTIFIERS)}."
        for key in keys
    ]
    spans_by_doc = dict(
        collect_rows(
            find_secrets(
                documents(
                    spark, enumerate(lines + IDENTIFIERS + [" ".join(IDENTIFIERS)])
                )
            )
        )
    )
    detected_by_length = Counter(
        len(key)
        for n, key in enumerate(keys)
        if any(key in lines[n][s["start"] : s["end"]] for s in spans_by_doc[n])
    )
    assert all(
        detected_by_length[n] >= min_recall * len(keys) / 3
        for n, min_recall in ((24, 0.75), (32, 0.9), (64, 0.99))
    )
    assert not any(
        span["start"] > line.index(",")
        for n, line in enumerate(lines)
        for span in spans_by_doc[n]
    )
    assert not any(spans_by_doc[n] for n in range(len(lines), len(spans_by_doc)))


@pytest.mark.parametrize("length, share", [(20, 0.55), (24, 0.7), (32, 0.9)])
def test_detects_key_among_fifty_identifiers(spark, length, share):
    rng = random.Random(length)
    parts = "Get Set Http Json Buffer Stream Config Batch Query Node Utf8 Sql Cache Lock Map Proxy V2 Xml Key".split()
    keys = ["".join(rng.choices(ENCODINGS["base62"], k=length)) for _ in range(300)]
    lines = [
        " ".join(
            [
                key,
                *IDENTIFIERS,
                *("".join(rng.sample(parts, 6)) for _ in range(50 - len(IDENTIFIERS))),
            ]
        )
        for key in keys
    ]
    span_ends = [
        span["end"]
        for _, doc_spans in collect_rows(
            find_secrets(documents(spark, enumerate(lines)))
        )
        for span in doc_spans
    ]
    assert span_ends.count(length) >= share * len(keys) and set(span_ends) == {length}


def test_known_pattern_secret_is_not_also_reported_as_random(spark):
    docs = documents(spark, [(None, "token = 'q7Zk2VbN9xLp4RtY8wCe3HsD5uJm6AfG'")])
    assert collect_rows(find_secrets(docs)) == [
        (None, [{"start": 9, "end": 41, "kind": "assign"}])
    ]


@pytest.mark.parametrize("encoding, cells", [("hex", 3), ("base64", 6)])
def test_statistics_match_theoretical_moments_on_random_strings(spark, encoding, cells):
    rng = random.Random(3)
    tokens = documents(
        spark,
        [(n, "".join(rng.choices(ENCODINGS[encoding], k=200))) for n in range(1500)],
    )
    uniformity, pooled, *other_stats = zip(
        *(
            row[0]
            for row in tokens.select(randomness_statistics(F.col("text"))).collect()
        )
    )
    if encoding == "hex":
        assert set(other_stats.pop()) == {
            0
        }, "no capitalised word can be spelled without capitals"
    assert all(
        abs(fmean(z)) < 0.1 and abs(pvariance(z) - 1) < 0.15
        for z in (uniformity, *other_stats)
    )
    assert fmean(pooled) == pytest.approx(cells - 1, rel=0.1)


def test_runs_and_serial_correlation_detect_patterns_missed_by_uniformity(spark):
    sorted_symbols = ENCODINGS["base62"]
    alternating = "".join(f"{n % 10}{'abcdef'[n % 6]}" for n in range(20))
    tokens = documents(
        spark, enumerate([sorted_symbols, alternating, "q7Zk" * 10, "a+b.c"])
    )
    stats = dict(
        tokens.select("doc_id", randomness_statistics(F.col("text"))).collect()
    )
    assert (
        stats[0].uniformity < 0
        and stats[0].serial_correlation > 5
        and stats[0].runs < -5
    )
    assert stats[1].uniformity < 0 and stats[1].runs > 5
    assert stats[2].uniformity > 5 and stats[3] is None


def test_fdr_control_matches_weighted_benjamini_hochberg(spark):
    rng = random.Random(7)
    families = [
        [(rng.random() ** 4, 0, rng.choice([16, 40, 900])) for _ in range(n % 12)]
        for n in range(200)
    ]

    def select_p_values(family):
        return [p for p, *_ in apply_benjamini_hochberg(family)]

    df = spark.createDataFrame(
        enumerate(families),
        "n int, family array<struct<p: double, start: int, end: int>>",
    )
    assert_same_rows(
        df.select("n", select_significant_candidates(F.col("family"), 0.05)["p"]),
        enumerate(map(select_p_values, families)),
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        find_secrets(documents(spark, [])).collect()
        == redact_secrets(documents(spark, [])).collect()
        == []
    )


def test_report_on_sample_tables_uses_no_python_udf_or_shuffle(spark, sample_tables):
    def build_expected_row(doc_id, text):
        base_spans = find_base_spans(text, with_names=True)
        serialized = ",".join(
            f"{kind}:{start}:{end}" for start, end, kind in base_spans
        )
        kinds = [span[2] for span in base_spans]
        return (
            doc_id,
            *map(kinds.count, SECRET_KINDS[:3]),
            sha256(serialized.encode()).hexdigest(),
        )

    report = secret_report(spark, sample_tables)
    docs = read_table(spark, sample_tables, "documents")
    assert format_schema(report.drop("n_random")) == (
        "doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, spans string"
    )
    assert_same_rows(
        report.drop("spans", "n_random"),
        [build_expected_row(*row) for row in collect_rows(docs["doc_id", "text"])],
    )
    assert not re.search(
        "Python|Arrow|Pandas|Exchange",
        report._jdf.queryExecution().executedPlan().toString(),
    )


def test_spans_with_names_match_brute_force(spark, texts):
    rows = find_secrets(documents(spark, texts.items()), with_names=True).collect()
    base_spans = {
        row.doc_id: [tuple(span) for span in row.spans if span.kind != "random"]
        for row in rows
    }
    assert base_spans == {
        doc_id: find_base_spans(text, with_names=True) for doc_id, text in texts.items()
    }


def test_report_spans_full_assignment_but_applies_min_length_to_value(spark, tmp_path):
    lines = ['😀 Token = "0123456789abcdef"', "password    =    hunter2", None]
    documents(spark, enumerate(lines)).write.parquet(f"{tmp_path}/documents.parquet")
    report = secret_report(spark, str(tmp_path)).select(
        "doc_id", "n_assign", "spans", "base_sha256"
    )
    expected = [(0, 1, "assign:2:27,hex:11:27"), (1, 0, ""), (2, 0, "")]
    assert_same_rows(
        report, [(*row, sha256(row[2].encode()).hexdigest()) for row in expected]
    )
