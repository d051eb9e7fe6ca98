"""Speculative assembly of multiline CSV records, block by block, before each block's initial quote state is known."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from postsieve.kernels.batches import split_into_lists


def join_lines(batches):
    """Join (file, block, line, opens_quote, stays_quoted) rows, given in file order, into record fragments.

    A block may start outside or inside a quoted field, so it is parsed both ways. A fragment is a run of lines that
    belong to the same record in both parses. The `from_outside` and `from_inside` structs hold the number of records
    started in the block so far (`begun`), and whether the fragment `opens` and `closes` the latest one. The first
    block of a file always starts outside quotes.
    """
    block_states = {}
    for file, block, lines, opens_quote, stays_quoted in _split_by_block(batches):
        line_offset, states = block_states.get(
            (file, block), (0, [(False, 0), (block > 0, 0)])
        )
        non_empty, is_fragment_start, parses = (
            pc.binary_length(lines).to_numpy() > 0,
            np.arange(len(lines)) == 0,
            [],
        )
        for in_quotes, record_offset in states:
            ends_inside = _ends_inside_quotes(in_quotes, opens_quote, stays_quoted)
            starts_outside = ~np.append(in_quotes, ends_inside[:-1])
            opens_record = starts_outside & non_empty
            parses.append(
                (record_offset + np.cumsum(opens_record), opens_record, ends_inside)
            )
            is_fragment_start |= starts_outside
        block_states[file, block] = line_offset + len(lines), [
            (quoted[-1], counts[-1]) for counts, _, quoted in parses
        ]

        starts = np.flatnonzero(is_fragment_start)
        sizes = np.diff(starts, append=len(lines))
        fragments = {
            "file": pa.repeat(file, len(starts)),
            "block": pa.repeat(block, len(starts)),
        }
        fragments |= {"first_line": line_offset + starts, "lines": sizes}
        fragments["record"] = pc.binary_join(
            split_into_lists(lines.cast(pa.string()), sizes), "\n"
        )
        for name, (record_counts, opens_record, ends_inside) in zip(
            ("from_outside", "from_inside"), parses
        ):
            fields = (
                record_counts[starts],
                opens_record[starts],
                ~ends_inside[starts + sizes - 1],
            )
            fragments[name] = pa.StructArray.from_arrays(
                fields, ["begun", "opens", "closes"]
            )
        yield pa.record_batch(fragments)


def _ends_inside_quotes(in_quotes, opens_quote, stays_quoted):
    """Return whether each line ends inside a quoted field, given the initial state `in_quotes`.

    A line with `opens_quote == stays_quoted` resets the state to that value. Any other line toggles the state if
    `opens_quote` is set and leaves it unchanged otherwise.
    """
    toggles = np.cumsum(np.append(in_quotes, opens_quote))
    toggles_before_reset = np.maximum.accumulate(
        np.where(opens_quote == stays_quoted, toggles[:-1], 0)
    )
    return (toggles[1:] - toggles_before_reset) % 2 == 1


def _split_by_block(batches):
    """Split each batch at file and block boundaries."""
    for batch in batches:
        files, blocks, lines, *flags = batch.columns
        opens_quote, stays_quoted = (
            column.to_numpy(zero_copy_only=False) for column in flags
        )
        ends = np.union1d(
            *(
                pc.run_end_encode(column).run_ends.to_numpy()
                for column in (files, blocks)
            )
        )
        for span in map(slice, [0, *ends], ends):
            yield files[span.start].as_py(), blocks[span.start].as_py(), lines[
                span
            ], opens_quote[span], stays_quoted[span]
