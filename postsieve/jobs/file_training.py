"""Train incrementally on CSV exports as they land, keeping the filter in sync with the mail tables.

In addition to the tables written by `postsieve.jobs.ingest`, the store holds the log-odds model's `term_counts`,
`lexicon` and `stop_list`, and the relay `reputation` table. All are updated in the same commit, so each mail is trained
on exactly once and the streaming jobs can use the store as their model.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsieve.jobs.ingest import IngestResult, stage_files
from postsieve.jobs.updates import stage_reputation, stage_term_counts
from postsieve.operators.segmentation import (
    Segmenter,
    build_han_segmenter,
    clean_lexicon,
)
from postsieve.sources import csv_files
from postsieve.sources.scratch import scratch_scope
from postsieve.sources.store import Store


@dataclass(frozen=True)
class IncrementalTrainingLoader:
    """A `loader` for batch and streaming ingestion that also updates the model, using only new labeled mail.

    A store pins the lexicon and stop list from its first training run, since counts from different segmentations cannot
    be summed. The counts do not depend on file order or batching. Each relay takes the label of its most recently
    loaded mail. Files that were ingested without training are backfilled from `labeled_mail`.
    """

    lexicon: DataFrame
    stop_list: DataFrame

    @scratch_scope()
    def __call__(self, store: Store, landed_files: DataFrame) -> IngestResult:
        num_trained_files = store.facts.get("learned_files", 0)
        needs_backfill = num_trained_files < store.facts.get("files", 0)
        result = stage_files(store, landed_files)
        if needs_backfill:
            first_untrained_id = csv_files.mail_id(
                F.lit(num_trained_files).cast("bigint"), F.lit(0)
            )
            self._learn(
                store,
                store.read("labeled_mail").filter(
                    F.col("mail_id") >= first_untrained_id
                ),
            )
        elif result.labeled_folders or "term_counts" not in store:
            self._learn(
                store, store.read_folders("labeled_mail", result.labeled_folders)
            )
        store.facts["learned_files"] = store.facts["files"]
        return result

    def _learn(self, store: Store, mails: DataFrame) -> None:
        stage_term_counts(store, mails, self._segmenter(store))
        stage_reputation(store, mails)

    def _segmenter(self, store: Store) -> Segmenter:
        if "lexicon" not in store:
            store.put("lexicon", clean_lexicon(self.lexicon))
            store.put("stop_list", self.stop_list)
        return build_han_segmenter(store.read("lexicon"), store.read("stop_list"))
