"""Token shard layout, and the stages that write and read shard files."""

from dataclasses import dataclass
from hashlib import sha256
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow import fs

from postsieve.llm.kernels.arrays import to_list_array
from postsieve.llm.kernels.bpe import SLICE_BYTES, Encoder
from postsieve.llm.kernels.feistel import FeistelPermutation
from postsieve.llm.kernels.words import split_bytes, texts_to_bytes, iter_text_slices


@dataclass(frozen=True)
class ShardLayout:
    """Layout of fixed-length token sequences in headerless shard files.

    Slot `s` is stored in shard `s // sequences_per_shard` at byte offset `s % sequences_per_shard * stride`.
    """

    n_tokens: int
    sequence_length: int
    sequences_per_shard: int
    dtype: str
    separator_id: int
    key: str

    @property
    def n_sequences(self):
        return -(-self.n_tokens // self.sequence_length)

    @property
    def n_shards(self):
        return -(-self.n_sequences // self.sequences_per_shard)

    @property
    def stride(self):
        return self.sequence_length * np.dtype(self.dtype).itemsize

    @property
    def order(self):
        """The permutation that maps a sequence's index in the token stream to its slot."""
        return FeistelPermutation(self.n_sequences, self.key)

    def slots_of(self, shard):
        return range(
            shard * self.sequences_per_shard,
            min((shard + 1) * self.sequences_per_shard, self.n_sequences),
        )


def _resolve_shard_path(directory, shard):
    filesystem, path = fs.FileSystem.from_uri(directory)
    return filesystem, f"{path}/shard-{shard:06d}.bin"


def encode_range(batches, vocabulary, separator_id, dtype):
    """Tokenize one sorted range of documents, recording each document's token offsets within the range."""
    offset = 0
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"], SLICE_BYTES):
            ids, bounds = Encoder.of(vocabulary).encode(batch["text"][row_slice])
            ids = np.insert(ids.astype(dtype), bounds[1:], separator_id)
            bounds = bounds + np.arange(len(bounds))
            tokens = split_bytes(ids, bounds * ids.itemsize).cast(pa.binary())
            columns = {
                "start": offset + bounds[:-1],
                "end": offset + bounds[1:],
                "tokens": tokens,
            }
            yield pa.record_batch(
                {
                    "range_no": batch["range_no"][row_slice],
                    "doc_id": batch["doc_id"][row_slice],
                    **columns,
                }
            )
            offset += len(ids)


def cut_fragments(batches, layout, range_starts, shards):
    """Split documents at sequence boundaries and yield the fragments that belong to the given range of shards."""
    itemsize = np.dtype(layout.dtype).itemsize
    for batch in batches:
        for row_slice in iter_text_slices(batch["tokens"], SLICE_BYTES):
            docs = batch[row_slice]
            data, bounds = texts_to_bytes(docs["tokens"])
            starts = (
                range_starts[docs["range_no"].to_numpy()] + docs["start"].to_numpy()
            )
            bounds = bounds // itemsize
            first_seq = starts // layout.sequence_length
            last_seq = (starts + np.diff(bounds) - 1) // layout.sequence_length
            doc_idx = np.repeat(np.arange(len(docs)), last_seq - first_seq + 1)
            sequences = (
                first_seq[doc_idx]
                + np.arange(len(doc_idx))
                - np.searchsorted(doc_idx, doc_idx)
            )
            offsets = np.maximum(starts[doc_idx], sequences * layout.sequence_length)
            slots = layout.order.forward(sequences)
            fragments = {
                "shard": slots // layout.sequences_per_shard,
                "place": slots % layout.sequences_per_shard * layout.sequence_length
                + offsets % layout.sequence_length,
                "doc_id": docs["doc_id"].take(doc_idx),
                "tokens": split_bytes(
                    data,
                    np.append(offsets - starts[doc_idx] + bounds[doc_idx], bounds[-1])
                    * itemsize,
                ),
            }
            in_range = (fragments["shard"] >= shards.start) & (
                fragments["shard"] < shards.stop
            )
            yield pa.record_batch(
                fragments | {"tokens": fragments["tokens"].cast(pa.binary())}
            ).filter(in_range)


def write_shard(shard, batches, layout, directory):
    """Assemble a shard from its fragments, write the shard file and return its index rows."""
    slots = np.array(layout.slots_of(shard))
    length = layout.sequence_length
    tokens = np.full(len(slots) * length, layout.separator_id, layout.dtype)
    lineage = []
    for batch in batches:
        for offset, fragment in zip(batch["place"].to_numpy(), batch["tokens"]):
            ids = np.frombuffer(fragment.as_buffer(), layout.dtype)
            tokens[offset : offset + len(ids)] = ids
        lineage.append(batch.select(["place", "doc_id"]).take(np.arange(len(batch))))

    # Task retries are idempotent: every attempt writes the same bytes, and the file is published atomically.
    filesystem, path = _resolve_shard_path(directory, shard)
    filesystem.create_dir(path.rpartition("/")[0])
    temp_path = f"{path}.{uuid4().hex}.draft"
    with filesystem.open_output_stream(temp_path) as file:
        file.write(tokens)
    filesystem.move(temp_path, path)

    lineage = pa.Table.from_batches(lineage).sort_by("place")
    sequences = layout.order.backward(slots)
    lineage_offsets = np.searchsorted(
        lineage["place"].to_numpy(), np.arange(len(slots) + 1) * length
    )
    return pa.record_batch(
        {
            "slot": slots,
            "shard": np.full(len(slots), shard),
            "byte_offset": np.arange(len(slots)) * layout.stride,
            "sequence_no": sequences,
            "n_tokens": np.minimum(layout.n_tokens - sequences * length, length),
            "doc_ids": to_list_array(
                lineage["doc_id"].combine_chunks(), lineage_offsets
            ),
            "tokens_sha256": [
                sha256(sequence).hexdigest() for sequence in tokens.reshape(-1, length)
            ],
        }
    )


def read_slots(layout, directory, start, stop, batch_size=256):
    """Yield (first slot, matrix with one sequence per row) for slots `start` to `stop`, reading files sequentially."""
    for shard in range(
        start // layout.sequences_per_shard, -(-stop // layout.sequences_per_shard)
    ):
        slots = layout.slots_of(shard)
        first_slot = max(start, slots.start)
        end_slot = min(stop, slots.stop)
        if first_slot >= end_slot:
            continue
        filesystem, path = _resolve_shard_path(directory, shard)
        with filesystem.open_input_file(path) as file:
            if file.size() != len(slots) * layout.stride:
                raise OSError(
                    f"{path} has {file.size()} bytes instead of {len(slots) * layout.stride}"
                )
            file.seek((first_slot - slots.start) * layout.stride)
            for slot in range(first_slot, end_slot, batch_size):
                data = file.read(min(batch_size, end_slot - slot) * layout.stride)
                yield slot, np.frombuffer(data, layout.dtype).reshape(
                    -1, layout.sequence_length
                )
