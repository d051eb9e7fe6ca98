"""Stacked ensemble variants, evaluated on the dev set.

Each job publishes and returns the `predictions` table, and records `dev_accuracy` in the store's `facts`.
"""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsieve.functions.labels import label_from_score
from postsieve.operators import reputation
from postsieve.operators.ensemble import (
    MARGIN_COLUMNS,
    VERDICT_INPUTS,
    BaseModels,
    TrainingConfig,
    compute_out_of_fold_margins,
)
from postsieve.operators.evaluation import (
    classification_metrics,
    validate_prediction_coverage,
    build_summary_table,
)
from postsieve.operators.log_odds import fit_log_odds
from postsieve.operators.scoring import score
from postsieve.operators.segmentation import build_han_segmenter
from postsieve.operators.stacking import (
    VERDICT_CUTS,
    VOTE_CUTS,
    Stack,
    fit_stack,
    quantile_cuts,
)
from postsieve.operators.tree_stack import TreeStack
from postsieve.sources.scratch import checkpoint, scratch_scope, spill
from postsieve.sources.store import Store
from postsieve.sources.tables import Corpus

log = logging.getLogger(__name__)

RULE_FEATURE_CUTS = {"flag": VERDICT_CUTS, "trust": VOTE_CUTS}
_BASE_MARGIN_COLUMNS = dict(zip(("naive_bayes", "logistic"), MARGIN_COLUMNS))


@scratch_scope()
def run_stack_with_rules(corpus: Corpus, output: str) -> DataFrame:
    """Train and evaluate a stack on the contact and relay rule features plus both text models' predictions.

    The `trust` feature is computed leave-one-out on the training set to avoid leaking the label to the trees.
    """
    segmenter = build_han_segmenter(corpus.lexicon)
    train = spill(
        segmenter.bags(
            reputation.with_rule_inputs(corpus.labeled("train").drop("mailbox_id"))
        )
    )
    base_models = BaseModels.fit(train)
    train = checkpoint(base_models.apply(train))
    stack = fit_stack(
        reputation.with_leave_one_out_vote(train), VERDICT_INPUTS | RULE_FEATURE_CUTS
    )

    dev = base_models.apply(
        segmenter.bags(
            reputation.with_rule_inputs(corpus.mail("dev").drop("mailbox_id"))
        )
    )
    reputation_lookup = reputation.build_reputation_lookup(
        reputation.fit_reputation(train)
    )
    return _publish_predictions(
        reputation.with_trust_vote(dev, reputation_lookup), stack, output
    )


@scratch_scope()
def run_out_of_fold_stack(corpus: Corpus, output: str) -> DataFrame:
    """Train and evaluate a stack on the text models' out-of-fold margins."""
    segmenter = build_han_segmenter(corpus.lexicon)
    train = spill(segmenter.bags(corpus.labeled("train").drop("mailbox_id")))
    out_of_fold, dev = compute_out_of_fold_margins(
        train, segmenter.bags(corpus.mail("dev").drop("mailbox_id"))
    )
    out_of_fold = checkpoint(out_of_fold)
    validate_prediction_coverage(train, out_of_fold, ["mail_id"], MARGIN_COLUMNS)
    return _publish_predictions(
        dev, fit_stack(out_of_fold, quantile_cuts(out_of_fold, MARGIN_COLUMNS)), output
    )


@scratch_scope()
def run_margin_stack(
    corpus: Corpus, output: str, base_fraction: float = 0.5
) -> DataFrame:
    """Train and evaluate a stack on the margins of five base models.

    The base models are naive Bayes, logistic regression, and plain, weighted and smoothed log-odds. They are fit on
    `base_fraction` of the training set, and the stack is fit on their margins for the held-out remainder.
    """
    segmenter = build_han_segmenter(corpus.lexicon)
    in_base_split = TrainingConfig(base_fraction=base_fraction).in_base
    train = spill(segmenter.bags(corpus.labeled("train").drop("mailbox_id")))
    base_models = BaseModels.fit(train.filter(in_base_split))
    variants = {
        "log_odds": {},
        "weighted_log_odds": {"weighted": True},
        "smoothed_log_odds": {"floor": 0.5},
    }
    margin_cols = _BASE_MARGIN_COLUMNS | {name: f"{name}_score" for name in variants}
    fitted_models = [
        base_models.bayes,
        base_models.logistic,
        *(fit_log_odds(base_models.stats, **params) for params in variants.values()),
    ]
    models = dict(zip(margin_cols.values(), fitted_models))

    held_out = checkpoint(score(train.filter(~in_base_split), **models))
    stack = fit_stack(held_out, quantile_cuts(held_out, list(models)))
    return _publish_predictions(
        score(segmenter.bags(corpus.mail("dev").drop("mailbox_id")), **models),
        stack,
        output,
        margin_cols,
    )


def _publish_predictions(
    dev: DataFrame,
    stack: Stack | TreeStack,
    output: str,
    margin_cols: Mapping = _BASE_MARGIN_COLUMNS,
) -> DataFrame:
    store = Store(dev.sparkSession, output)
    scored = (
        stack.with_margin(dev, "margin")
        .withColumn("prediction", label_from_score(F.col("margin")))
        .drop("margin")
    )
    predictions = store.put("predictions", scored)
    prediction_cols = {
        model: label_from_score(F.col(margin)) for model, margin in margin_cols.items()
    } | {"stack": F.col("prediction")}
    metric_rows = [
        {"model": model, **classification_metrics(prediction, ["accuracy"])}
        for model, prediction in prediction_cols.items()
    ]
    accuracy = dict(build_summary_table(predictions, metric_rows).collect())
    log.info("dev accuracy: %s", accuracy)
    store.commit(dev_accuracy=accuracy)
    return predictions
