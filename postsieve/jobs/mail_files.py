"""Restartable end-to-end job that classifies landed CSV files and writes answer files."""

import logging

from pyspark.sql import DataFrame, SparkSession

from postsieve.jobs.ingest import ingest_folder
from postsieve.operators.log_odds import TextFilter, fit_log_odds
from postsieve.operators.segmentation import Segmenter
from postsieve.operators.term_stats import count_terms
from postsieve.sources.answers import write_answers_per_file
from postsieve.sources.models import load_term_stats, save_term_stats
from postsieve.sources.store import Store

log = logging.getLogger(__name__)


def classify_landed_files(
    spark: SparkSession, landing: str, output: str, segmenter: Segmenter
) -> DataFrame:
    """Ingest the files, train a log-odds model on the labeled ones and classify the unlabeled ones.

    Each stage commits separately and records how many files it has processed. A rerun skips stages
    that are up to date and recomputes them when new files arrive. Returns the `predictions` table:
    file_id, record_no, score, prediction.
    """
    store = ingest_folder(spark, landing, output)
    for stage_name, run_stage in (
        ("trained", _train),
        ("scored", _score),
        ("answered", _write_answers),
    ):
        if store.facts.get(stage_name) == store.facts["files"]:
            log.info("already %s", stage_name)
            continue
        run_stage(store, segmenter)
        store.commit(**{stage_name: store.facts["files"]})
    return store.read("predictions")


def _train(store: Store, segmenter: Segmenter) -> None:
    stats = count_terms(
        segmenter.bags(store.read("labeled_mail").select("mail_id", "label", "text"))
    )
    stats.sizes.require_both()
    save_term_stats(store, stats.terms.table, stats.sizes)


def _score(store: Store, segmenter: Segmenter) -> None:
    text_filter = TextFilter(segmenter, fit_log_odds(load_term_stats(store)))
    store.put(
        "predictions",
        text_filter.classify(store.read("unlabeled_mail").drop("mail_id")),
    )


def _write_answers(store: Store, segmenter: Segmenter) -> None:
    unlabeled_files = store.read("files").filter("NOT has_labels")
    write_answers_per_file(
        store.read("predictions"), unlabeled_files, store.reserve("answers")
    )
