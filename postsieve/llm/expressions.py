"""Per-row column expressions that run in near-linear time in the length of the text."""

from collections.abc import Callable
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if `body` uses it for every element of an array."""
    return F.transform(F.array(value), lambda bound_value: body(bound_value))[0]


def total(values: Column) -> Column:
    """Return the sum of a numeric array as a double."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an int array with `combine`, in O(log n) passes."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return F.transform(
            acc,
            lambda x, i: F.when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    def scan(array: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(array) + 1).cast("int")),
            array,
            scan_step,
        )

    return let(values.cast("array<int>"), scan)


def find_regex_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches as structs of `found` (text) and `end` (offset in code points).

    The pattern must not produce empty matches.
    """

    def add_end_offsets(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        ends = prefix_scan(
            F.zip_with(
                gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
            ),
            add,
        )
        with_offsets = F.zip_with(
            matches,
            ends,
            lambda match, end: F.struct(match.alias("found"), end.alias("end")),
        )
        return F.when(F.size(matches) > 0, with_offsets).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), add_end_offsets)


def extract_substrings(
    text: Column, starts: Column, ends: Column, block_size: int = 1024
) -> Column:
    """Return the substring for each pair of start and end offsets.

    The text is split into blocks first because Spark locates an offset by scanning from the start of the string.
    """

    def extract_substring(blocks: Column, start: Column, end: Column) -> Column:
        first_block = F.floor(start / block_size).cast("int")
        length = F.greatest(end - start, F.lit(0))
        covering_text = F.array_join(
            F.slice(
                blocks, first_block + 1, F.floor(length / block_size).cast("int") + 2
            ),
            "",
        )
        return F.substring(covering_text, start - first_block * block_size + 1, length)

    blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{block_size}}}+"), 0)
    return let(
        blocks,
        lambda bound_blocks: F.zip_with(
            starts, ends, lambda start, end: extract_substring(bound_blocks, start, end)
        ),
    )
