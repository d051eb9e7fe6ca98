"""Arrival logs for deduplicating replayed rows, however late they arrive.

A watermark would limit the allowed lateness, and a state store would retain every ID indefinitely. A log is
instead a regular table, partitioned by the date of a timestamp that all duplicates of a row share, so a batch
is checked only against the partitions it touches.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postsieve.functions.time import utc_date
from postsieve.operators.joins import Lookup
from postsieve.sources.store import Store


@dataclass(frozen=True)
class ArrivalLog:
    """A deduplication log stored in table `name`, with one row per `key`, partitioned by the UTC date of `time`."""

    name: str
    key: str
    time: str

    @property
    def day(self) -> Column:
        return utc_date(F.col(self.time)).cast("string")

    def unseen(self, store: Store, batch: DataFrame) -> Lookup:
        """Deduplicate the batch and return the rows not yet logged. `totals["days"]` covers their date partitions."""
        deduplicated = Lookup.of(
            batch.dropDuplicates([self.key]), self.key, days=F.collect_set(self.day)
        )
        overlapping_days = set(deduplicated.totals["days"]).intersection(
            store.partitions(self.name)
        )
        if not overlapping_days:
            return deduplicated
        # Semi-join the log against the batch, rather than the reverse, to avoid shuffling the log.
        seen_keys = (
            store.read(self.name, overlapping_days)
            .select(self.key)
            .join(deduplicated.select().join_side, self.key, "left_semi")
        )
        return Lookup.of(
            deduplicated.table.join(seen_keys, self.key, "left_anti"),
            self.key,
            days=F.collect_set(self.day),
        )

    def record(self, store: Store, new_rows: DataFrame) -> None:
        """Append unseen rows to the log. They should include any columns that later batches will need."""
        store.append(self.name, new_rows, self.day)


MESSAGES = ArrivalLog("messages", "message_id", "received_at")
REPORTS = ArrivalLog("reports", "report_id", "reported_at")
