"""Corpus-wide word lookups for each document, without shuffling one row per word.

Documents are hash-partitioned into chunks of a few megabytes. In each request/reply *round*, a chunk pre-aggregates its
keys and sends them to the buckets that own them; each bucket compares the records it receives and replies only where
needed. A key reaches its bucket once per chunk, however many documents contain it. The texts are shuffled once and all
rounds reuse that shuffle. Chunk assignment depends only on the rows, so a retried task sends the same records.

With very many chunks, each chunk-to-bucket packet would be nearly empty. Records are then routed in two hops through
relays, so that each chunk or relay sends only about the square root of that number of packets.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsieve.llm.kernels.parcels import ask, sort_chunk, relay, make_bucket_responder
from postsieve.llm.texts import Texts, get_chunk_bytes, estimate_row_bytes

_PACKET_SCHEMA = "destination int, sender int, relayed_width int, records binary"
# Below this many bytes of source text per packet, the per-packet overhead costs more than a second hop.
LEAST_TEXT_PER_PARCEL = 32


@dataclass(frozen=True)
class Chunks:
    """Documents partitioned into chunks, as rows of (chunk, doc_id, row_hash, text).

    A larger corpus gets more chunks, not larger ones. Each chunk covers a range of row_hash; to avoid skew, surplus
    copies of heavily duplicated rows are spread over additional chunks numbered after those ranges.
    `fan` is the fan-out of each relay, or 0 if records are sent directly to their destination.
    """

    rows: DataFrame
    count: int
    buckets: int
    fan: int

    @classmethod
    def of(cls, docs: DataFrame, chunks_per_bucket: int = 1) -> "Chunks":
        spark = docs.sparkSession
        texts = Texts.of(docs)
        is_first_copy = F.col("copy") == 0
        total_bytes = (
            texts.rows.filter(is_first_copy).agg(F.sum(estimate_row_bytes())).first()[0]
            or 0
        )
        min_partitions = 3 * spark.sparkContext.defaultParallelism
        num_ranges = max(total_bytes // get_chunk_bytes(spark) + 1, min_partitions)
        range_chunk = F.shiftright(
            (F.shiftright("row_hash", 32) + (1 << 31)) * num_ranges, 32
        )
        salted_chunk = num_ranges + F.pmod(
            F.xxhash64("row_hash", "copy"), F.lit(max(texts.surplus_chunks, 1))
        )
        chunk_id = (
            F.when(is_first_copy, range_chunk).otherwise(salted_chunk).cast("int")
        )
        num_chunks = num_ranges + texts.surplus_chunks
        num_buckets = max(num_chunks // chunks_per_bucket, min_partitions)
        fan_out = (
            math.isqrt(num_chunks) + 1
            if get_chunk_bytes(spark) < num_buckets * LEAST_TEXT_PER_PARCEL
            else 0
        )
        return cls(
            texts.rows.withColumn("chunk", chunk_id).drop("copy"),
            num_chunks,
            num_buckets,
            fan_out,
        )

    def round(
        self,
        request_fn: Callable,
        layout: np.dtype,
        reply_fn: Callable,
        replies: DataFrame | None = None,
    ):
        """Run one request/reply round and return the replies, to be passed to `finish` or to another round.

        `request_fn(chunk[, replies])` returns records of dtype `layout`, which needs a uniformly distributed `key` field.
        `reply_fn(records, senders)` returns which of a bucket's records get a reply, along with those replies.
        """
        send = ask(request_fn, self.buckets, self.fan)
        if replies is None:
            requests_df = self.rows.groupBy("chunk").applyInArrow(
                lambda key, chunk: send(key, chunk), _PACKET_SCHEMA
            )
        else:
            requests_df = self._beside(replies).applyInArrow(
                lambda key, chunk, received: send(key, chunk, received), _PACKET_SCHEMA
            )
        replies_df = (
            self._delivered(requests_df)
            .groupBy("destination")
            .applyInArrow(
                make_bucket_responder(reply_fn, layout, self.fan), _PACKET_SCHEMA
            )
        )
        return self._delivered(replies_df)

    def finish(
        self, finalize_fn: Callable, replies: DataFrame, schema: str
    ) -> DataFrame:
        """Apply `finalize_fn(chunk, replies)` to each chunk and return the resulting tables as one DataFrame."""
        return self._beside(replies).applyInArrow(
            lambda chunk, received: finalize_fn(sort_chunk(chunk), received), schema
        )

    def _delivered(self, packets: DataFrame) -> DataFrame:
        return (
            packets.groupBy("destination").applyInArrow(relay, _PACKET_SCHEMA)
            if self.fan
            else packets
        )

    def _beside(self, replies: DataFrame):
        return self.rows.groupBy("chunk").cogroup(replies.groupBy("destination"))
