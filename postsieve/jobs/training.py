"""Jobs that train and save models, and score mail using only a saved model."""

import logging
import time
from dataclasses import asdict, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsieve.operators.ensemble import VERDICT_INPUTS, BaseModels, TrainingConfig
from postsieve.operators.features import Vocabulary
from postsieve.operators.joins import Lookup
from postsieve.operators.log_odds import TextFilter, fit_log_odds
from postsieve.operators.logistic import (
    Descent,
    GradientDescentConfig,
    run_gradient_descent,
)
from postsieve.operators.reputation import fit_reputation, with_relay
from postsieve.operators.segmentation import build_han_segmenter
from postsieve.operators.stacking import fit_stack
from postsieve.operators.term_stats import count_terms
from postsieve.session import run_concurrently
from postsieve.sources.answers import write_answers
from postsieve.sources.models import load_stacked, save_stacked, save_term_stats
from postsieve.sources.scratch import scratch_scope, spill
from postsieve.sources.store import Store
from postsieve.sources.tables import Corpus

log = logging.getLogger(__name__)


def train_text_filter(corpus: Corpus, weighted: bool = False) -> TextFilter:
    """Train the log-odds classifier on train_mail in a single pass."""
    segmenter = build_han_segmenter(corpus.lexicon, corpus.stop_list)
    stats = count_terms(segmenter.bags(corpus.labeled("train").select("label", "text")))
    return TextFilter(segmenter, fit_log_odds(stats, weighted))


@scratch_scope()
def train_stacked_model(
    corpus: Corpus, output: str, config: TrainingConfig = TrainingConfig()
) -> None:
    """Train naive Bayes, logistic regression and their stacked ensemble on train_mail and save them."""
    bags = spill(
        build_han_segmenter(corpus.lexicon).bags(config.sample(corpus.splits("train")))
    )
    base_models = BaseModels.fit(bags, config)
    store = Store(corpus.spark, output)
    save_stacked(
        store,
        corpus.lexicon,
        base_models,
        fit_stack(base_models.apply(bags), VERDICT_INPUTS),
    )
    store.commit()


def score_with_saved_model(
    mails: DataFrame, model_path: str, output: str, single_file: bool = False
) -> DataFrame:
    """Classify mail with the stacked model at `model_path`. Publishes `predictions` and `answers`; returns the former."""
    classifier = load_stacked(Store(mails.sparkSession, model_path))
    store = Store(mails.sparkSession, output)
    predictions = store.put(
        "predictions", classifier.classify(mails.select("mail_id", "text"))
    )
    write_answers(predictions, store.reserve("answers"), mails.count(), single_file)
    store.commit(model=model_path)
    return predictions


def train_live_filter(corpus: Corpus, output: str) -> None:
    """Train and save the artifacts for the streaming jobs: log-odds model, lexicon, stop list and relay reputation."""
    train = corpus.labeled("train").drop("mailbox_id")
    store = Store(corpus.spark, output)

    def save_term_counts() -> None:
        stats = count_terms(
            build_han_segmenter(corpus.lexicon, corpus.stop_list).bags(train)
        )
        stats.sizes.require_both()
        save_term_stats(store, stats.terms.table, stats.sizes)

    tables = {
        "lexicon": corpus.lexicon,
        "stop_list": corpus.stop_list,
        "reputation": fit_reputation(with_relay(train)),
    }
    run_concurrently(
        corpus.spark,
        save_term_counts,
        *(partial(store.put, name, df) for name, df in tables.items()),
    )
    store.commit()


def fit_logistic_with_checkpoints(
    corpus: Corpus,
    output: str,
    config: GradientDescentConfig = GradientDescentConfig(),
    save_every_seconds: float = 5.0,
) -> DataFrame:
    """Fit logistic regression on train_mail with periodic checkpoints, and return term_id, term, weight and rounds.

    The first run persists the bag-of-words training data and the vocabulary. Later runs with the same `output`
    resume from the last checkpoint using that data, and produce the same weights as an uninterrupted run.
    """
    store = Store(corpus.spark, output)
    if "bags" not in store:
        mails = corpus.labeled("train").drop("mailbox_id")
        stats = count_terms(
            store.put("bags", build_han_segmenter(corpus.lexicon).bags(mails))
        )
        stats.sizes.require_both()
        store.put(
            "weights",
            Vocabulary.fit(stats).terms.table.withColumn("weight", F.lit(0.0)),
        )
        store.commit(
            mails=stats.sizes.total,
            schedule=asdict(config),
            iterations=0,
            settled=False,
        )
    if store.facts["schedule"] != asdict(config):
        raise ValueError(
            f"{output} holds a fit with other settings: {store.facts['schedule']}"
        )

    saved_weights = Lookup.of(store.read("weights"), "term")
    vocabulary = Vocabulary(saved_weights.select("term_id", "cf", "df", "idf"))
    idf, weights = vocabulary.vectors(saved_weights, F.col("idf"), F.col("weight"))
    initial_state = Descent(idf, weights, store.facts["mails"], config)
    initial_state = replace(
        initial_state,
        iterations=store.facts["iterations"],
        settled=store.facts["settled"],
    )
    log.info("starting after iteration %s", initial_state.iterations)
    last_checkpoint_time = time.monotonic()

    def checkpoint_if_due(states: list[Descent]) -> None:
        nonlocal last_checkpoint_time
        (state,) = states
        if state.done or time.monotonic() - last_checkpoint_time >= save_every_seconds:
            store.put("weights", vocabulary.table_with(weight=state.weights))
            store.commit(iterations=state.iterations, settled=state.settled)
            last_checkpoint_time = time.monotonic()

    (final_state,) = run_gradient_descent(
        store.read("bags"), vocabulary, [initial_state], checkpoint_if_due
    )
    return store.read("weights").select(
        "term_id", "term", "weight", F.lit(final_state.iterations).alias("rounds")
    )
