"""Archive of live message texts, optimized for point lookups by message ID and arrival time.

The table is partitioned by arrival date. Files use small row groups with a Bloom filter on message_id, so
fetching a few messages reads only the row groups that contain them.
"""

from pyspark.sql import DataFrame

from postsieve.operators.joins import Lookup
from postsieve.session import session_settings
from postsieve.sources.arrivals import MESSAGES
from postsieve.sources.store import Store

ROW_GROUP_BYTES = 2 << 20
# Above this many IDs nearly every row group matches, so skip predicate pushdown and scan their date partitions.
MAX_PROBED_IDS = 20_000
_TABLE_NAME = "archive"
_BLOOM_FILTER_OPTIONS = {
    "parquet.bloom.filter.enabled#message_id": "true",
    "parquet.bloom.filter.fpp#message_id": 0.00001,
    # Each row group uses the smallest of ten candidate filter sizes that fits its number of IDs.
    "parquet.bloom.filter.adaptive.enabled": "true",
    "parquet.bloom.filter.candidates.number#message_id": 10,
    "parquet.bloom.filter.max.bytes": 512 << 10,
}


def archive_texts(store: Store, messages: DataFrame) -> None:
    """Stage an append of message_id, received_at and text to the archive. Duplicate messages are allowed."""
    with session_settings(
        store.spark, _BLOOM_FILTER_OPTIONS | {"parquet.block.size": ROW_GROUP_BYTES}
    ):
        store.append(
            _TABLE_NAME,
            messages.select("message_id", "received_at", "text"),
            MESSAGES.day,
        )


def fetch_texts(store: Store, lookup: Lookup) -> DataFrame:
    """Join archived `text` to `lookup` on message_id. `lookup.totals["days"]` must cover the messages' partitions."""
    texts = store.read(_TABLE_NAME, lookup.totals["days"]).select("message_id", "text")
    if 0 < lookup.rows <= MAX_PROBED_IDS:
        message_ids = (
            lookup.table.select("message_id").toArrow()["message_id"].to_pylist()
        )
        texts = texts.filter(
            f"message_id IN ({', '.join(f'{message_id}L' for message_id in message_ids)})"
        )
    return lookup.pick_from(texts)
