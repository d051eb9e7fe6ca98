"""Test the corpus pipeline and stage checkpointing. The password in the test corpus is a dummy value."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from postsieve.llm.staging import run_stages
from postsieve.sources.store import Store
from tests.compare import assert_same_rows, collect_rows
from tests.corpora import write_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
)
from tests.llm.test_bpe import expected_report
from tests.llm.test_quality import generate_labeled_docs


def write_corpus(spark, folder, rows, labels):
    docs_df = documents(spark, rows)
    docs_df.write.parquet(str(folder / "documents.parquet"))
    write_table(folder / "labels.parquet", "labels", labels)
    return docs_df


def test_each_stage_consumes_previous_stage_output(spark, tmp_path, tokenizer_folder):
    rng = random.Random(1)
    labeled_rows = generate_labeled_docs(240, seed=6)
    original = generate_text(rng, 140)
    text_with_secret = f"{generate_text(rng, 60)} password=correct-horse-battery {generate_text(rng, 60)}"
    injected_rows = [
        (1000, original),
        (1000, original),
        (1001, apply_random_edits(rng, original, 1)),
        (1002, text_with_secret),
    ]
    rows = [
        (i, text, rng.choice(["a", "b", None]))
        for i, text, *_ in labeled_rows + injected_rows
    ] + [(None, t) for t in EDGE_CASE_TEXTS]
    docs_df = write_corpus(
        spark, tmp_path, rows, [(doc_id, label) for doc_id, _, label in labeled_rows]
    )

    tokens_df = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))
    stage_dfs = [
        Store(spark, str(tmp_path / "out")).read(name)
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs)
    filtered, deduplicated, redacted, mixed = (
        collect_rows(df.filter("doc_id IS NOT NULL")["doc_id", "text"])
        for df in stage_dfs
    )
    assert sorted(filtered) == sorted(
        [row[:2] for row in labeled_rows if row[2]] + injected_rows
    )
    assert sorted(deduplicated) == sorted({row for row in filtered if row[0] != 1001})
    assert sorted(redacted) == sorted(
        (i, text.replace("correct-horse-battery", "[SECRET]"))
        for i, text in deduplicated
    )
    assert set(mixed) <= set(redacted) and set(Counter(mixed).values()) == {1, 2}
    word_counts = [
        sum(len(text.split()) for _, text in stage_rows)
        for stage_rows in (redacted, mixed)
    ]
    assert word_counts[1] == pytest.approx(1.5 * word_counts[0], rel=0.02)
    assert_same_rows(
        tokens_df.drop("ids"),
        expected_report(
            collect_rows(stage_dfs[-1]["doc_id", "text"]), tokenizer_folder
        ),
    )
    corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))
    assert Store(spark, str(tmp_path / "out")).version == len(corpus_pipeline.STAGES)


def test_empty_input(spark, tmp_path):
    write_corpus(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_interrupted_run_resumes_after_last_completed_stage(spark, tmp_path):
    def interrupt(*args):
        raise InterruptedError

    def make_filter_stage(condition):
        return lambda spark, docs_df, folder: docs_df.filter(condition)

    with pytest.raises(InterruptedError):
        run_stages(
            [("first", make_filter_stage("id > 1")), ("second", interrupt)],
            spark.range(5),
            "",
            str(tmp_path),
        )
    result_df = run_stages(
        [("first", interrupt), ("second", make_filter_stage("id < 4"))],
        spark.range(5),
        "",
        str(tmp_path),
    )
    assert_same_rows(result_df, [(2,), (3,)])


def test_changed_rows_tables_or_settings_invalidate_checkpoints(spark, tmp_path):
    stage_calls = []

    def run_and_count_calls(ids, labels=(1,), setting=0):
        def record_call(spark, docs_df, folder):
            stage_calls.append(ids)
            return docs_df

        docs_df, labels_df = (
            spark.createDataFrame(values, "int") for values in (ids, labels)
        )
        assert_same_rows(
            run_stages(
                [("only", record_call)],
                docs_df,
                "",
                str(tmp_path),
                [labels_df, setting],
            ),
            zip(ids),
        )
        return len(stage_calls)

    assert [
        run_and_count_calls([1, 2]),
        run_and_count_calls([2, 1]),
        run_and_count_calls([1, 3]),
        run_and_count_calls([1, 3], labels=[2]),
        run_and_count_calls([1, 3], [2], 5),
    ] == [1, 1, 2, 3, 4]
