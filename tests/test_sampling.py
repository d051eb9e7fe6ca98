import math

import pytest
from pyspark.sql import functions as F

from postsieve.jobs.split import sample_collection
from postsieve.operators import sampling
from postsieve.operators.sampling import mark_sample, train_dev_split
from postsieve.sources.store import Store
from postsieve.sources.tables import Corpus
from tests import corpora
from tests.compare import assert_same_rows


def mails(spark, count, step=1):
    return spark.range(0, count * step, step).toDF("mail_id")


def ids(df):
    return {row.mail_id for row in df.collect()}


def get_train_ids(df, **options):
    return ids(train_dev_split(df, **options).filter("split = 'train'"))


@pytest.mark.parametrize(
    "count, share, size",
    [(0, 0.8, 0), (1, 0.8, 0), (9, 0.8, 7), (100, 0.29, 29), (7, 1, 7)],
)
def test_train_split_size_is_exact(spark, count, share, size):
    assert len(get_train_ids(mails(spark, count), share=share)) == size


def test_split_is_uniform_and_deterministic(spark, monkeypatch):
    train_ids = get_train_ids(mails(spark, 50_000))
    assert len(train_ids) == 40_000
    for subset in (range(10_000), range(0, 50_000, 5)):
        assert abs(len(train_ids.intersection(subset)) - 8000) < 200
    assert (
        abs(len(train_ids & get_train_ids(mails(spark, 50_000), seed=43)) - 32_000)
        < 200
    )
    monkeypatch.setattr(sampling, "_MAX_CANDIDATES", 0)
    assert get_train_ids(mails(spark, 50_000).repartition(3)) == train_ids


@pytest.mark.parametrize("step", [1, 2**32])
def test_samples_are_unbiased_deterministic_and_independent_across_seeds(spark, step):
    df = mails(spark, 200_000, step)
    sampled_ids = ids(mark_sample(df).filter("kept"))
    assert abs(len(sampled_ids) - 2000) <= 5 * math.sqrt(0.0099 * 200_000)
    assert ids(mark_sample(df.repartition(3)).filter("kept")) == sampled_ids
    assert len(ids(mark_sample(df, seed=43).filter("kept")) & sampled_ids) < 45
    assert sampled_ids < ids(mark_sample(df, 0.02).filter("kept"))


def test_sampled_rows_are_written_unchanged(spark, tmp_path, odd_tables):
    marked_df = sample_collection(
        Corpus(spark, odd_tables).table("train_mail"), str(tmp_path), fraction=0.5
    )
    sampled_ids = ids(marked_df.filter(F.col("kept")))
    source_rows = corpora.odd()["train_mail"]
    assert 0 < len(sampled_ids) < marked_df.count() == len(source_rows)
    assert_same_rows(
        Store(spark, str(tmp_path)).read("sample"),
        [mail for mail in source_rows if mail[0] in sampled_ids],
    )


def test_fractions_outside_unit_interval_are_rejected(spark):
    for operator in (mark_sample, train_dev_split):
        with pytest.raises(ValueError):
            operator(mails(spark, 1), 80)
