"""Check results when every task that reads the documents fails once after emitting its rows and is retried."""

import subprocess
import sys
from pathlib import Path

from postsieve.llm.conversations import prefix_trie
from postsieve.llm.mixing import plan_mix
from postsieve.llm.ngram_join import find_near_duplicate_groups
from postsieve.llm.packing import pack_pieces
from postsieve.llm.queries import MIX_CONFIG
from postsieve.llm.search import search
from postsieve.llm.substrings import remove_repeated_passages
from postsieve.session import build_session
from tests.compare import assert_same_rows, collect_rows
from tests.conftest import TEST_SPARK_CONFIG
from tests.llm.brute_force import without_repeats
from tests.llm.corpora import documents, generate_near_duplicate_corpus
from tests.llm.test_conversations import (
    SCHEMA,
    expected_nodes,
    group_turns_by_conversation,
    generate_edge_case_conversations,
)
from tests.llm.test_mixing import assert_plan_matches_recipe
from tests.llm.test_ngram_join import expected_groups
from tests.llm.test_packing import validate_and_count_sequences
from tests.llm.test_search import expected_hits, create_items_df
from tests.test_task_failures import inject_task_failure_once


def run_with_failing_tasks():
    spark_config = {
        "spark.master": "local[3,3]",
        "spark.sql.shuffle.partitions": "2",
        **TEST_SPARK_CONFIG,
    }
    spark = build_session(settings=spark_config)
    spark.sparkContext.setLogLevel("OFF")
    rows = generate_near_duplicate_corpus(originals=8)
    docs = inject_task_failure_once(documents(spark, rows, clashing=False))
    assert_same_rows(
        remove_repeated_passages(docs).drop("removed"), without_repeats(rows, 20)
    )
    assert_same_rows(
        find_near_duplicate_groups(docs).drop("row_hash", "group_key"),
        expected_groups(rows),
    )
    assert_plan_matches_recipe(
        plan_mix(docs, MIX_CONFIG), [(*row, None) for row in rows], MIX_CONFIG
    )
    assert_same_rows(
        search(docs, create_items_df(spark, rows[-5:])), expected_hits(rows, rows[-5:])
    )
    packed_df = pack_pieces(
        docs.selectExpr("doc_id", "0 AS piece", "pmod(doc_id, 50) + 1 AS length"), 50
    )
    assert packed_df.count() == len(rows) and validate_and_count_sequences(
        collect_rows(packed_df["sequence_id", "offset", "length"]), 50
    )
    turns = generate_edge_case_conversations()
    trie = prefix_trie(
        inject_task_failure_once(spark.createDataFrame(turns, SCHEMA)), shard_turns=30
    )
    assert_same_rows(
        trie.with_end_digests(), expected_nodes(group_turns_by_conversation(turns))
    )


def test_results_are_correct_after_task_retries():
    """Run in a subprocess because the shared Spark session does not retry failed tasks."""
    script = f"from {__name__} import run_with_failing_tasks; run_with_failing_tasks()"
    subprocess.run(
        [sys.executable, "-c", script],
        cwd=Path(__file__).parents[2],
        check=True,
        timeout=900,
    )
