"""Tests that aggregates do not double-count rows when Spark retries a failed task."""

import subprocess
import sys
from pathlib import Path

from pyspark import TaskContext

from postsieve.operators.features import Vocabulary
from postsieve.operators.joins import Lookup
from postsieve.operators.logistic import fit_logistic
from postsieve.operators.scoring import classify
from postsieve.operators.segmentation import build_han_segmenter
from postsieve.operators.term_stats import count_terms
from postsieve.session import build_session
from postsieve.sources.scratch import spill
from postsieve.sources.tables import Corpus
from tests.brute_force import queries as expected
from tests.brute_force.basics import InMemoryCorpus
from tests.compare import assert_same_rows
from tests.conftest import TEST_SPARK_CONFIG


def inject_task_failure_once(df):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("made-up failure")

    return df.mapInArrow(fail_on_first_attempt, df.schema)


def train_with_failing_tasks(data_dir):
    spark_config = {
        "spark.master": "local[2,3]",
        "spark.sql.shuffle.partitions": "2",
        **TEST_SPARK_CONFIG,
    }
    spark = build_session(settings=spark_config)
    spark.sparkContext.setLogLevel("OFF")
    assert Lookup.of(inject_task_failure_once(spark.range(100)), "id").rows == 100

    corpus = Corpus(spark, data_dir)
    bags_df = inject_task_failure_once(
        spill(
            inject_task_failure_once(
                build_han_segmenter(corpus.lexicon).bags(corpus.splits())
            )
        )
    )
    train_df = bags_df.filter("split = 'train'")
    stats = count_terms(train_df)
    model = fit_logistic(train_df, stats, Vocabulary.fit(stats))
    assert_same_rows(
        classify(bags_df, model, "margin"),
        expected.logistic_job(InMemoryCorpus(data_dir)),
    )


def test_results_are_correct_after_task_retries(odd_tables):
    """Run in a subprocess because the shared SparkSession does not retry tasks."""
    script = f"from {__name__} import train_with_failing_tasks; train_with_failing_tasks({odd_tables!r})"
    subprocess.run(
        [sys.executable, "-c", script],
        cwd=Path(__file__).parents[1],
        check=True,
        timeout=900,
    )
