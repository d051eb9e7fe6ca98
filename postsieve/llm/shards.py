"""Write a corpus as binary token shards, pre-shuffled into training order.

Documents are tokenized, concatenated in doc_id order with a separator after each, and split into fixed-length
sequences. A keyed Feistel permutation computes each sequence's slot in the training order without a global sort. A
shard stores a range of slots at a fixed stride, so a trainer reads sequentially and can resume from any slot with one
seek. The output depends only on the documents and the key, not on the cluster or the input partitioning.
"""

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postsieve.llm.bpe import BpeTokenizer
from postsieve.llm.kernels.arrays import sizes_to_offsets, to_list_array
from postsieve.llm.kernels.shard_files import (
    ShardLayout,
    cut_fragments,
    encode_range,
    read_slots,
    write_shard,
)
from postsieve.llm.staging import eager_shuffle_cleanup, write_to_staging
from postsieve.llm.texts import Texts
from postsieve.sources import folders
from postsieve.sources.scratch import scratch_scope

_ENCODED_SCHEMA = "range_no int, doc_id bigint, start bigint, end bigint, tokens binary"
_FRAGMENT_SCHEMA = "shard bigint, place bigint, doc_id bigint, tokens binary"
_INDEX_SCHEMA = (
    "slot bigint, shard bigint, byte_offset bigint, sequence_no bigint, n_tokens bigint, doc_ids array<bigint>, "
    "tokens_sha256 string"
)


@dataclass(frozen=True)
class TrainingShards:
    """A fully written shard folder containing `manifest.json`, `shard-*.bin` and a Parquet `index`."""

    folder: str
    layout: ShardLayout

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "TrainingShards":
        return cls(
            folder,
            ShardLayout(
                **json.loads(folders.read_text(spark, f"{folder}/manifest.json"))
            ),
        )

    def index(self, spark: SparkSession) -> DataFrame:
        """Return each slot's file location, sequence number, unpadded token count, document ids and checksum."""
        if not self.layout.n_sequences:
            return spark.createDataFrame([], _INDEX_SCHEMA)
        return (
            spark.read.schema(_INDEX_SCHEMA)
            .option("recursiveFileLookup", True)
            .parquet(f"{self.folder}/index")
        )

    def resume(self, slot: int = 0) -> Iterator[np.ndarray]:
        """Yield the sequences in training order, starting at `slot`. Intended for trainers; does not require Spark."""
        for _, sequences in read_slots(
            self.layout, self.folder, slot, self.layout.n_sequences
        ):
            yield from sequences

    def sequences(self, spark: SparkSession) -> DataFrame:
        """Read all sequences from the shard files into a DataFrame of slot and ids."""
        layout, folder = self.layout, self.folder

        def read_shards(batches):
            for slots in (
                layout.slots_of(shard)
                for batch in batches
                for shard in batch["id"].to_pylist()
            ):
                for first_slot, ids in read_slots(
                    layout, folder, slots.start, slots.stop
                ):
                    id_lists = to_list_array(
                        ids.ravel().astype(np.int32),
                        np.arange(len(ids) + 1) * layout.sequence_length,
                    )
                    yield pa.record_batch(
                        {"slot": first_slot + np.arange(len(ids)), "ids": id_lists}
                    )

        return spark.range(layout.n_shards).mapInArrow(
            read_shards, "slot bigint, ids array<int>"
        )


def write_training_shards(
    docs: DataFrame,
    tokenizer: BpeTokenizer,
    folder: str,
    key: str = "0",
    sequence_length: int = 2048,
    sequences_per_shard: int = 4096,
    separator: str = "<|endoftext|>",
    waves: int = 4,
) -> TrainingShards:
    """Write the shards to a new `folder`, an absolute path or URI accessible to Spark and PyArrow on every node.

    Token ids are little-endian uint16 if the vocabulary fits, otherwise uint32. The last sequence of the token stream
    is padded with the separator. Shards are written in up to `waves` batches, so only a fraction of the tokens is
    shuffled at a time. The manifest is written last; a folder without one is incomplete.

    Each row is a separate document, including duplicates. A null or empty text produces only a separator. Null doc_ids
    sort first, and rows with the same doc_id are ordered by a hash of the text. Other columns are ignored. Empty input
    produces no shards. Very long texts are not split for encoding and need about 30 times their size in memory.
    """
    spark = docs.sparkSession
    if min(sequence_length, sequences_per_shard, waves) < 1:
        raise ValueError(
            "sequence_length, sequences_per_shard and waves must be at least 1"
        )
    if folders.exists(spark, folder):
        raise FileExistsError(f"{folder} exists already")
    dtype = "<u2" if tokenizer.size <= 1 << 16 else "<u4"
    separator_id = tokenizer.special_id(separator)
    encode = partial(
        encode_range,
        vocabulary=tokenizer.vocabulary,
        separator_id=separator_id,
        dtype=dtype,
    )
    with scratch_scope(), eager_shuffle_cleanup(spark):
        partitioned = (
            Texts.of(docs)
            .rows.repartitionByRange("doc_id", "row_hash", "copy")
            .drop("copy")
        )
        partitioned = partitioned.sortWithinPartitions("doc_id", "row_hash")
        encoded = write_to_staging(
            partitioned.withColumn("range_no", F.spark_partition_id()).mapInArrow(
                encode, _ENCODED_SCHEMA
            )
        )
        range_sizes = dict(encoded.groupBy("range_no").agg(F.max("end")).collect())
        range_starts = sizes_to_offsets(
            [
                range_sizes.get(range_no, 0)
                for range_no in range(max(range_sizes, default=0) + 1)
            ]
        )
        layout = ShardLayout(
            int(range_starts[-1]),
            sequence_length,
            sequences_per_shard,
            dtype,
            separator_id,
            str(key),
        )
        shards_per_wave = max(
            -(-layout.n_shards // waves), spark.sparkContext.defaultParallelism
        )
        for first_shard in range(0, layout.n_shards, shards_per_wave):
            _write_wave(
                encoded,
                range_starts,
                layout,
                folder,
                range(first_shard, min(first_shard + shards_per_wave, layout.n_shards)),
            )
    folders.write_text_atomically(
        spark, f"{folder}/manifest.json", json.dumps(asdict(layout))
    )
    return TrainingShards(folder, layout)


def _write_wave(
    encoded: DataFrame,
    range_starts: np.ndarray,
    layout: ShardLayout,
    folder: str,
    shards: range,
) -> None:
    def write_shard_group(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        yield write_shard(key[0].as_py(), batches, layout, folder)

    split_into_fragments = partial(
        cut_fragments, layout=layout, range_starts=range_starts, shards=shards
    )
    index = (
        encoded.mapInArrow(split_into_fragments, _FRAGMENT_SCHEMA)
        .groupBy("shard")
        .applyInArrow(write_shard_group, _INDEX_SCHEMA)
    )
    index.write.parquet(f"{folder}/index/{shards.start:06d}")
