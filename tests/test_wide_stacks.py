"""Tests for stacked ensembles with too many inputs to enumerate in a grid."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from postsieve.jobs.stacks import run_margin_stack
from postsieve.operators.committee import Committee
from postsieve.operators.ensemble import TrainingConfig
from postsieve.operators.segmentation import build_han_segmenter
from postsieve.plans.models import stack_many_models
from postsieve.sources.scratch import spill
from postsieve.sources.store import Store
from postsieve.sources.tables import Corpus
from tests.brute_force.basics import (
    NaiveBayesModel,
    LogisticModel,
    LogOddsModel,
    InMemoryCorpus,
    labeled,
)
from tests.compare import assert_same_rows, collect_rows, format_schema
from tests.test_models import get_matching_mail_ids


def expected_verdicts(reference, n_groups):
    bitstrings = [""] * len(reference.splits)
    for group in range(n_groups):
        group_mails = [
            mail
            for mail in labeled(reference.train)
            if mail.mail_id % n_groups == group
        ]
        if len({mail.label for mail in group_mails}) < 2:
            bitstrings = [bits + "000" for bits in bitstrings]
            continue
        examples = [(m.bag, m.label) for m in group_mails]
        log_odds = LogOddsModel((m.terms, m.label) for m in group_mails)
        models = NaiveBayesModel(examples, reference.features), LogisticModel(
            examples, features=reference.features
        )
        for idx, (_, mail) in enumerate(reference.splits):
            margins = log_odds.score(mail.terms), *(
                model.margin(mail.bag) for model in models
            )
            bitstrings[idx] += "".join(str(int(margin > 0)) for margin in margins)
    return [
        (split, mail.mail_id, mail.label, bits)
        for (split, mail), bits in zip(reference.splits, bitstrings)
    ]


def test_thirty_base_models_match_reference_and_stack_accuracy_is_comparable(
    spark, sample_tables
):
    result_df = stack_many_models(spark, sample_tables)
    assert (
        format_schema(result_df)
        == "split string, mail_id bigint, label int, verdicts string, prediction int"
    )
    assert_same_rows(
        result_df.drop("prediction"),
        expected_verdicts(InMemoryCorpus(sample_tables), 10),
    )

    rows = result_df.collect()
    assert len({(row.verdicts, row.prediction) for row in rows}) == len(
        {row.verdicts for row in rows}
    )
    train, dev = (
        [row for row in labeled(rows) if row.split == split]
        for split in ("train", "dev")
    )
    for i, j in combinations(range(30), 2):
        counts = Counter(
            (row.verdicts[i] + row.verdicts[j], row.label) for row in train
        )
        max_pair_correct = sum(
            max(counts[pair, 0], counts[pair, 1]) for pair in ("00", "01", "10", "11")
        )
        assert sum(
            row.prediction == row.label for row in train
        ) >= max_pair_correct - 0.01 * len(train)
    best_base_accuracy = max(
        np.mean([int(row.verdicts[model_idx]) == row.label for row in dev])
        for model_idx in range(30)
    )
    assert (
        np.mean([row.prediction == row.label for row in dev])
        >= best_base_accuracy - 0.02
    )


def test_single_class_group_always_predicts_ham(spark, odd_tables):
    corpus = Corpus(spark, odd_tables)
    bags_df = spill(build_han_segmenter(corpus.lexicon).bags(corpus.splits("train")))
    predictions_df = Committee.fit(
        bags_df.filter("mail_id % 2 != 0 OR label = 1"), corpus.stop_list, 2
    ).verdicts(bags_df)
    assert collect_rows(
        predictions_df.drop("split", "mail_id", "label").groupBy().max()
    ) == [(0, 0, 0, 1, 1, 1)]


def test_five_margin_stack_dev_accuracy_is_comparable_to_base_models(
    spark, tmp_path, sample_tables
):
    reference = InMemoryCorpus(sample_tables)
    base_ids = get_matching_mail_ids(
        spark, sample_tables, TrainingConfig(base_fraction=0.5).in_base
    )
    examples = [
        (mail.bag, mail.label)
        for mail in labeled(reference.train)
        if mail.mail_id in base_ids
    ]
    bayes = NaiveBayesModel(examples)
    logistic = LogisticModel(examples)
    log_odds = LogOddsModel(examples)
    smoothed_log_odds = LogOddsModel(examples, 0.5)
    scorers = (
        bayes.margin,
        logistic.margin,
        log_odds.score,
        lambda bag: log_odds.score(bag, weighted=True),
        smoothed_log_odds.score,
    )
    predictions_df = run_margin_stack(Corpus(spark, sample_tables), str(tmp_path))
    expected_margins = [
        (mail.mail_id, mail.label, *(scorer(mail.bag) for scorer in scorers))
        for mail in reference.dev
    ]
    assert_same_rows(predictions_df.drop("prediction"), expected_margins)
    accuracy = Store(spark, str(tmp_path)).facts["dev_accuracy"]
    assert len(accuracy) == 6 and accuracy["stack"] >= max(accuracy.values()) - 0.02
