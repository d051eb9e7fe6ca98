"""Small synthetic corpora, including the edge cases that every operator must handle."""

import random

import pyarrow as pa
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "One",
    "\0",
    "a\u00a0b\u2003c\x1cd\x85e",
    "😀 发票 Ünï İ",
    "x" * 70_000,
]
# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = (
    "block chunk component_id copies count end features fingerprint group_key identity ids kept key n_links n_words "
    "node parts quality range_no redacted row score size spans start target row_hash tie tokens vector "
    "depth digest item_no m piece position rank slot words"
).split()


def generate_text(rng, n_words, vocabulary=3000):
    """Generate text with a long-tailed word distribution, about a third of it English stop words."""
    stop_words = "the of and a to in is".split()
    return " ".join(
        (
            rng.choice(stop_words)
            if rng.random() < 0.33
            else _make_word(int(vocabulary ** rng.random()))
        )
        for _ in range(n_words)
    )


def _make_word(number):
    return "".join(
        "ba ko mi ren tu sel do fa lin pe".split()[int(digit)] for digit in str(number)
    )


def apply_random_edits(rng, text, n_edits):
    """Return the text with up to `n_edits` random word substitutions, deletions or insertions."""
    words = text.split()
    for _ in range(n_edits):
        index = rng.randrange(len(words) or 1)
        words[index : index + rng.randrange(2)] = [
            _make_word(rng.randrange(10**6))
        ] * rng.randrange(2)
    return " ".join(words)


def generate_near_duplicate_corpus(seed=3, originals=25):
    """Generate (doc_id, text) rows of unrelated texts, exact and near duplicates, edit chains, boilerplate and edge cases."""
    rng = random.Random(seed)
    texts = EDGE_CASE_TEXTS * 2
    boilerplate = [generate_text(rng, 30) for _ in range(4)]
    for _ in range(originals):
        text = generate_text(rng, rng.choice([3, 6, 25, 80, 80, 400])) + rng.choice(
            ["", "", f"\n{boilerplate[0]}"]
        )
        texts += [text] * rng.choice([1, 1, 3]) + [text.upper()] * (rng.random() < 0.2)
        for _ in range(rng.choice([0, 2, 9])):
            texts.append(
                apply_random_edits(
                    rng, rng.choice([text, texts[-1] or text]), rng.choice([1, 2, 4])
                )
                or text
            )
    texts += ["\n".join(rng.sample(boilerplate, rng.randint(1, 4))) for _ in range(15)]
    texts += [
        f"{boilerplate[1]} {generate_text(rng, suffix_len, 10**9)}"
        for suffix_len in (1, 1, 1, 5, 5, 5, 8, 8, 20)
    ]
    return list(zip(rng.sample(range(-500, 5000), len(texts)), texts))


def documents(spark, rows, clashing=True):
    """Create a multi-partition DataFrame of (doc_id, text[, source]) rows, adding conflicting columns by default."""
    schema = pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    )
    df = spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )
    return (with_conflicting_columns(df) if clashing else df).repartition(3)


def with_conflicting_columns(df):
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})
