"""Sparse count matrices packed into binary blocks, and gradient aggregation kernels for iterative training."""

from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa

from postsieve.kernels.bags import look_up_terms
from postsieve.kernels.batches import split_into_lists

# The first three arrays of a block have one value per email; the last two have one value per matrix entry.
BLOCK_FIELDS = ("lengths", "labels", "folds", "term_ids", "counts")
MAILS_PER_BLOCK = 2048
TOTALS_BLOCK_ID = -1
# Up to this many parts share a term dictionary, unless it is too small to be worth sharing or too large to extend.
PARTS_PER_MAIL_BLOCK = 8
SHARED_TERMS = range(1 << 12, 1 << 20)


def pack(batches, vocabulary):
    """Pack (bag, label, fold) rows into blocks. `vocabulary` is the broadcast lookup table of term ids."""
    for batch in batches:
        for offset in range(0, batch.num_rows, MAILS_PER_BLOCK):
            bags, labels, folds = batch.slice(offset, MAILS_PER_BLOCK).columns
            bags = look_up_terms(
                bags, vocabulary.value, ["term_id", "n"], keep_unknown=False
            )
            yield pa.record_batch(
                _block(bags, labels, folds, bags.flatten().field("term_id").to_numpy())
            )


def pack_with_terms(batches):
    """Pack each batch of (bag, label, fold) rows into one zero-indexed `part` of a mail block with local term ids.

    `terms` lists the terms first seen in that part, with ids starting at `first_id`. Parts share ids so that each
    term's weight is sent only once per mail block.
    """
    part, dictionary = 0, None
    for batch in batches:
        terms = batch["bag"].flatten().field("term").dictionary_encode()
        previous_terms = dictionary if part else terms.dictionary[:0]
        merged = pa.concat_arrays(
            [previous_terms, terms.dictionary]
        ).dictionary_encode()
        first_id = len(previous_terms)
        dictionary = merged.dictionary
        local_ids = merged.indices[first_id:].take(terms.indices).to_numpy()
        delta = {
            "part": [part],
            "first_id": [first_id],
            "terms": split_into_lists(
                dictionary[first_id:], [len(dictionary) - first_id]
            ),
        }
        yield pa.record_batch(
            _block(batch["bag"], batch["label"], batch["fold"], local_ids) | delta
        )
        part = (
            (part + 1) % PARTS_PER_MAIL_BLOCK if len(dictionary) in SHARED_TERMS else 0
        )


def _block(bags, labels, folds, term_ids):
    per_mail = [
        column.to_numpy().astype(np.int32)
        for column in (bags.value_lengths(), labels, folds)
    ]
    per_entry = term_ids, bags.flatten().field("n").to_numpy()
    downcast = [
        values.astype(np.min_scalar_type(values.max(initial=0))) for values in per_entry
    ]
    return {
        name: [values.tobytes()]
        for name, values in zip(BLOCK_FIELDS, per_mail + downcast)
    }


def _unpack_block(batch, row):
    buffers = [batch[name][row].as_buffer() for name in BLOCK_FIELDS]
    lengths, labels, folds = (np.frombuffer(buffer, np.int32) for buffer in buffers[:3])
    widths = (max(len(buffer), 1) // max(lengths.sum(), 1) for buffer in buffers[3:])
    term_ids, counts = (
        np.frombuffer(buffer, f"u{width}") for buffer, width in zip(buffers[3:], widths)
    )
    return lengths, labels, folds, term_ids.astype(np.intp), counts.astype(float)


def _accumulate_gradients(sums, block, weights, biases, held_out):
    """Add the block's per-term gradients, bias gradient and log loss, in that order, to each model's row of `sums`.

    An email contributes residual * count to each term and its residual to the bias, where the residual is
    sigmoid(margin) - label. Emails in a model's held-out folds are skipped.
    """
    for model_sums, model_weights, bias, held_out_folds in zip(
        sums, weights, biases, held_out
    ):
        lengths, labels, folds, term_ids, counts = block
        if held_out_folds:
            is_train = ~np.isin(folds, held_out_folds)
            entries = np.flatnonzero(np.repeat(is_train, lengths))
            lengths = lengths[is_train]
            labels = labels[is_train]
            term_ids = term_ids[entries]
            counts = counts[entries]
        non_empty = lengths > 0
        margins = np.full(len(lengths), float(bias))
        margins[non_empty] += np.add.reduceat(
            model_weights[term_ids] * counts, (np.cumsum(lengths) - lengths)[non_empty]
        )
        softplus = np.logaddexp(0, margins)
        residuals = np.exp(margins - softplus) - labels
        np.add.at(model_sums, term_ids, counts * np.repeat(residuals, lengths))
        model_sums[-2:] += residuals.sum(), (softplus - labels * margins).sum()


def residual_sums(batches, weights, biases, held_out):
    """Sum gradients and log loss over a task's blocks into a matrix with one row per row of the broadcast `weights`."""
    weights = weights.value
    sums = np.zeros((len(weights), weights.shape[1] + 2))
    for batch in batches:
        for row in range(batch.num_rows):
            _accumulate_gradients(
                sums, _unpack_block(batch, row), weights, biases, held_out
            )
    yield pa.record_batch({"sums": [sums.tobytes()]})


def tile_sums(batches, models, biases, held_out, terms_per_block):
    """Yield one row per tile with its packed term positions (`places`) and gradient sums (`sums`).

    Input parts must be sorted by mail_block, and the first part of each must carry the weights for all `models`.
    Terms outside every tile have zero weight. The bias gradient and log loss are the two entries of `TOTALS_BLOCK_ID`.
    """
    position_dtype = np.min_scalar_type(terms_per_block - 1)
    rows = (batch.slice(row, 1) for batch in batches for row in range(batch.num_rows))
    for _, parts in groupby(rows, lambda part: part["mail_block"][0].as_py()):
        first_part = next(parts)
        term_blocks, positions, local_ids = first_part["tiles"][0].values.flatten()
        weighted_ids = local_ids.flatten().to_numpy()
        sentinel_id = int(weighted_ids.max(initial=0)) + 1
        weights, sums = np.zeros((2, len(models), sentinel_id + 3))
        weights[:, weighted_ids] = [
            first_part[name][0].values.to_numpy() for name in models
        ]
        for part in chain([first_part], parts):
            *per_mail, term_ids, counts = _unpack_block(part, 0)
            _accumulate_gradients(
                sums,
                (*per_mail, np.minimum(term_ids, sentinel_id), counts),
                weights,
                biases,
                held_out,
            )
        positions = [*(tile.values.to_numpy() for tile in positions), np.arange(2)]
        tiles = [*(sums[:, tile.values.to_numpy()] for tile in local_ids), sums[:, -2:]]
        yield pa.record_batch(
            {
                "term_block": [*term_blocks.to_pylist(), TOTALS_BLOCK_ID],
                "places": [tile.astype(position_dtype).tobytes() for tile in positions],
                "sums": [tile.tobytes() for tile in tiles],
            }
        )


def add_tiles(batches, models, terms_per_block):
    """Sum `tile_sums` rows, sorted by term_block, into one array per model, truncated after the last used position."""
    position_dtype = np.min_scalar_type(terms_per_block - 1)
    for term_block, tiles in groupby(
        (row for batch in batches for row in batch.to_pylist()),
        itemgetter("term_block"),
    ):
        total, size = np.zeros((len(models), terms_per_block)), 0
        for tile in tiles:
            positions = np.frombuffer(tile["places"], position_dtype)
            total[:, positions] += np.frombuffer(tile["sums"]).reshape(len(models), -1)
            size = max(size, int(positions[-1]) + 1)
        arrays = {
            name: split_into_lists(sums[:size], [size])
            for name, sums in zip(models, total)
        }
        yield pa.record_batch({"term_block": [term_block], **arrays})


def add_sums(batches):
    """Sum the partial results of `residual_sums`, keeping only one batch in memory at a time."""
    total = sum(
        np.frombuffer(partial_sums.as_buffer())
        for batch in batches
        for partial_sums in batch["sums"]
    )
    if isinstance(total, np.ndarray):
        yield pa.record_batch({"sums": [total.tobytes()]})
