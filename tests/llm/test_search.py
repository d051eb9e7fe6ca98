"""Compare ranked search with brute-force scoring of every (item, document) pair."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from postsieve.llm.kernels import fp_tree
from postsieve.llm.kernels.fp_tree import FpTree, TopKSearchBatch
from postsieve.llm.search import Bm25, search
from tests.compare import assert_same_rows, format_schema
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_near_duplicate_corpus,
    generate_text,
    with_conflicting_columns,
)


def terms(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def expected_hits(docs, items, k=10, saturation=8, length_norm_pct=75):
    bags = [(doc_id, Counter(terms(text))) for doc_id, text in docs if terms(text)]
    doc_freq = Counter(term for _, bag in bags for term in bag)
    n_terms = sum(bag.total() for _, bag in bags)
    for item_id, text in items:
        scored = []
        for doc_id, bag in bags:
            length_norm = (
                100
                - length_norm_pct
                + length_norm_pct * bag.total() * len(bags) // n_terms
            )
            score = 0
            for term in terms(text):
                idf = math.floor(
                    1000 * math.log((2 * len(bags) + 2) / (2 * doc_freq[term] + 1))
                )
                score += idf * (
                    10**9 * bag[term] // (1000 * bag[term] + saturation * length_norm)
                )
            scored += [(-score, doc_id is None, doc_id or 0)] * (score > 0)
        for rank, (score, is_null, doc_id) in enumerate(sorted(scored)[:k], 1):
            yield item_id, rank, None if is_null else doc_id, -score


def create_items_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "item_id bigint, text string")
    )


def generate_edge_case_corpus():
    rng, docs = random.Random(4), generate_near_duplicate_corpus()
    docs += [
        (None, docs[-1][1]),
        docs[-2],
        docs[-2],
        (9000, "ba " * 70_000),
        (9001, "A-b_c.D 9 ÄÖ é"),
    ]
    docs += [(9100 - n, "the same short text") for n in range(25)]
    texts = [
        *EDGE_CASE_TEXTS,
        "ba BA ba ko",
        "same",
        "äö a",
        "unheard",
        *(text for _, text in docs[-40::3]),
    ]
    items = list(enumerate(texts + [generate_text(rng, 12) for _ in range(20)]))
    return docs, [item for item in items if len(item[1] or "") < 10**5] + [
        items[-1],
        (None, "the ko"),
    ]


def test_hits_match_brute_force(spark):
    docs, items = generate_edge_case_corpus()
    hits_df = search(documents(spark, docs), create_items_df(spark, items))
    assert (
        format_schema(hits_df)
        == "item_id bigint, rank int, doc_id bigint, score bigint"
    )
    assert_same_rows(hits_df, expected_hits(docs, items))


def test_hits_are_independent_of_block_batch_and_tree_sizes(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(fp_tree, "TEAM_TERMS", 60)
    monkeypatch.setattr(fp_tree, "TREE_CELLS", 700)
    docs, items = generate_edge_case_corpus()
    items = [item for item in items if len(item[1] or "") < 1000]
    hits_df = search(
        documents(spark, docs),
        create_items_df(spark, items),
        3,
        Bm25(12, 40),
        block_bytes=3500,
    )
    assert_same_rows(hits_df, expected_hits(docs, items, 3, 12, 40))


@pytest.mark.parametrize(
    "docs, items", [([], [(1, "a")]), ([(1, "a")], []), ([(1, None)], [(1, "?")])]
)
def test_empty_documents_or_items_return_no_hits(spark, docs, items):
    assert search(documents(spark, docs), create_items_df(spark, items)).count() == 0


def test_fp_tree_shares_prefix_paths_for_most_frequent_terms():
    tfs = np.array([[1, 0, 4], [2, 3, 0], [0, 1, 1], [5, 1, 1]], np.uint8)
    tree = FpTree(tfs, m=np.array([40, 30, 20, 50]), doc_ids=np.arange(4))
    assert tree.children.tolist() == [[3, 1], [4, 0], [5, 2]]
    assert tree.max_tf[4:].tolist() == [[5, 3, 1], [5, 3, 4], [5, 3, 4]] and tree.min_m[
        4:
    ].tolist() == [30, 30, 20]


@pytest.mark.parametrize(
    "copies", [False, True], ids=["varied documents", "one document copied"]
)
def test_score_bounds_prune_most_tree_nodes(copies):
    rng, n_docs = np.random.default_rng(0), 4000
    doc_terms = [np.unique((300 ** rng.random(12)).astype(int)) for _ in range(n_docs)]
    doc_terms = [np.arange(300)] * n_docs if copies else doc_terms
    columns = {
        "doc_id": rng.permutation(n_docs),
        "m": np.full(n_docs, 100),
        "terms": doc_terms,
    }
    items = pa.record_batch(
        {
            "item_no": [0],
            "terms": [[1, 2, 150, 250]],
            "weights": [[100, 300, 4000, 5000]],
        }
    )
    search_batch = TopKSearchBatch(items, np.arange(300), k=10, saturation=8)
    search_batch.search(
        pa.record_batch(
            columns | {"tfs": [np.ones_like(term_ids) for term_ids in doc_terms]}
        )
    )
    assert len(search_batch.results()) == 10 and search_batch.nodes_bounded < n_docs / 3
