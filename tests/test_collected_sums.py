"""Check that the number of rows an iterative fit collects to the driver is independent of the partition count."""

import pytest

from postsieve.operators import count_matrix
from postsieve.operators.committee import Committee
from postsieve.operators.tuning import search_step_size
from tests.test_models import bags

MAILS = [(1, "a a c"), (1, "a a a b"), (0, "b b c"), (0, "b c c c"), (0, "a b b")]


@pytest.fixture
def collected_sums(spark, monkeypatch):
    """Record the number of partial sums collected in each pass over the training data."""
    monkeypatch.setattr(count_matrix, "LEAST_TASK_BYTES", 1)
    dataframe_cls = type(spark.range(0))
    row_counts = []
    original_collect = dataframe_cls.collect

    def counting_collect(df):
        rows = original_collect(df)
        if df.columns == ["sums"]:
            row_counts.append(len(rows))
        return rows

    monkeypatch.setattr(dataframe_cls, "collect", counting_collect)
    return row_counts


def test_step_size_search_collects_one_sum_per_iteration(spark, collected_sums):
    train_df = bags(spark, MAILS).repartition(4)
    n_iterations = max(
        row.rounds
        for row in search_step_size(train_df, train_df, steps=(0.001, 0.005)).collect()
    )
    assert collected_sums == [1] * n_iterations


def test_ensemble_fit_collects_one_sum_per_iteration_for_all_members(
    spark, collected_sums
):
    stop_words_df = spark.createDataFrame([("c",)], "entry string")
    ensemble = Committee.fit(
        bags(spark, 2 * MAILS).repartition(4), stop_words_df, groups=2
    )
    assert all(ensemble.members.values()) and set(collected_sums) == {1}
