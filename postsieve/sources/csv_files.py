"""Read and write mail as UTF-8 CSV files.

A field that starts with a double quote may contain commas, line breaks and doubled quotes. Other quotes and all
backslashes are literal. CRLF and a lone CR are normalized to LF, including inside quotes. Empty lines are skipped.

Spark's multi-line CSV reader assumes one line ending per file and reads each file in a single task. Mail exports mix
line endings and can be very large, so files are read as blocks of lines instead. The parsed records do not depend on
the file size or block size.
"""

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from postsieve.functions.labels import parse_label
from postsieve.kernels.records import join_lines
from postsieve.operators.joins import Lookup
from postsieve.operators.ordering import add_row_numbers
from postsieve.session import (
    limit_listing_parallelism,
    pack_small_files,
    concurrent_output_writers,
)
from postsieve.sources.folders import without_patterns
from postsieve.sources.scratch import spill

# Upper bound on the length of a JVM string.
LARGEST_RECORD_BYTES = 1 << 30
FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
RECORD_SCHEMA = "struct<text: string, label: string, has_more_fields: boolean>"

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"?)?+[^,]*+'
_UNCLOSED_QUOTE_PATTERN = rf'\A(?:{_FIELD_PATTERN},)*+"{_QUOTED_CONTENT_PATTERN}\z'
_BLOCK = ["file", "block"]
_RECORD = ["file", "position"]
_PARSE_STATE_SCHEMA = "struct<begun: bigint, opens: boolean, closes: boolean>"
_PART_SCHEMA = (
    "file string, block bigint, first_line bigint, lines bigint, record string, "
    f"from_outside {_PARSE_STATE_SCHEMA}, from_inside {_PARSE_STATE_SCHEMA}"
)
_RECORD_NO_BITS = 32


class RecordTooLargeError(ValueError):
    """Raised when `files` each contain a record too large for a row, most likely due to two stray quotes."""

    def __init__(self, files: Sequence[str]):
        super().__init__(
            f"refused for a record of more than {LARGEST_RECORD_BYTES} bytes: {', '.join(files)}"
        )
        self.files = list(files)


def read_lines(spark: SparkSession, files: Sequence[str]) -> DataFrame:
    """Read the lines of the given file URIs without listing any folder."""
    with limit_listing_parallelism(spark):
        return spark.read.text([without_patterns(unquote(file)) for file in files])


def read_records(lines: DataFrame) -> DataFrame:
    """Assemble the output of `spark.read.text` into raw CSV records.

    Returns file, position (1-based, counting any header), record and broken_line.

    A record is broken only if its quote is still open at the end of the file. It is returned as one row per line,
    numbered from 1 in `broken_line`, which is otherwise null. Every other record is returned as a single row, or raises
    `RecordTooLargeError` if it does not fit in one. Only records that span a block boundary are shuffled.
    """
    spark, line = lines.sparkSession, F.col("line")
    lines = lines.select(
        "_metadata.file_path", "_metadata.file_block_start", F.make_valid_utf8("value")
    )
    lines = lines.toDF(*_BLOCK, "line").withColumn(
        "opens_quote", line.rlike(_UNCLOSED_QUOTE_PATTERN)
    )
    lines = lines.withColumn(
        "stays_quoted", F.concat(F.lit('"'), line).rlike(_UNCLOSED_QUOTE_PATTERN)
    )
    parts = lines.mapInArrow(join_lines, _PART_SCHEMA)
    observation = Observation()
    parts = parts.withColumn("bytes", F.octet_length("record") + 1)
    needs_reassembly = (F.col("block") > 0) | ~F.col("from_outside.closes")
    with pack_small_files(spark):
        parts = spill(
            parts.observe(observation, F.bool_or(needs_reassembly).alias("is_divided"))
        )
    if not observation.get["is_divided"]:
        position = F.col("from_outside.begun").alias("position")
        null_broken_line = F.lit(None).cast("bigint")
        return parts.filter("from_outside.opens").select(
            "file", position, "record", null_broken_line.alias("broken_line")
        )

    parse_state = F.when(F.col("begins_inside"), F.col("from_inside")).otherwise(
        F.col("from_outside")
    )
    parts = parts.join(_resolve_block_start_states(parts).join_side, _BLOCK).select(
        "file",
        (F.col("earlier_records") + parse_state["begun"]).alias("position"),
        (F.col("earlier_lines") + F.col("first_line")).alias("first_line"),
        *(
            "record",
            "bytes",
            parse_state["opens"].alias("opens"),
            parse_state["closes"].alias("closes"),
        ),
    )
    is_complete = F.col("opens") & F.col("closes")
    is_empty_line = (F.col("bytes") == 1) & F.col("closes")
    complete = parts.filter(is_complete).select(*_RECORD, "record")
    return complete.unionByName(
        _reassemble_records(parts.filter(~is_complete & ~is_empty_line)),
        allowMissingColumns=True,
    )


def parse_records(
    records: DataFrame, has_header: Column, has_labels: Column
) -> DataFrame:
    """Drop headers and replace position and record with record_no, text, label, status and rejected_record.

    Lines of a broken record get the status 'bad_quoting'. A labelled record gets 'bad_fields' unless it has two fields,
    'bad_label' unless the second is exactly 0 or 1, and otherwise 'ok'. Unlabelled records use only their first field.
    """
    is_broken = F.col("broken_line").isNotNull()
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), "record"), F.lit(f",({_FIELD_PATTERN})"), 1
    )
    rows = records.withColumns(
        {"record_no": F.col("position") - has_header.cast("int"), "raw": raw_fields}
    )
    fields = F.struct(
        _unquote_field(F.get("raw", 0)),
        _unquote_field(F.get("raw", 1)),
        F.size("raw") > 2,
    )
    rows = rows.withColumn("fields", fields.cast(RECORD_SCHEMA))

    has_two_fields = F.col("fields.label").isNotNull() & ~F.col(
        "fields.has_more_fields"
    )
    label = F.when(
        has_labels & has_two_fields & ~is_broken, parse_label(F.col("fields.label"))
    )
    status = F.when(is_broken, "bad_quoting").when(
        ~has_labels | label.isNotNull(), "ok"
    )
    status = status.when(has_two_fields, "bad_label").otherwise("bad_fields")
    return rows.filter((F.col("record_no") > 0) | is_broken).select(
        *(name for name in records.columns if name not in ("position", "record")),
        "record_no",
        "fields.text",
        label.alias("label"),
        status.alias("status"),
        F.when(status != "ok", F.col("record")).alias("rejected_record"),
    )


def collapse_broken_records(records: DataFrame) -> DataFrame:
    """Keep only the first line of each broken record, leaving other records unchanged."""
    return records.filter(F.col("broken_line").isNull() | (F.col("broken_line") == 1))


def mail_id(file_no: Column, record_no: Column) -> Column:
    """Build an ID that sorts by file, then by record, without needing per-file record counts."""
    return F.shiftleft(file_no, _RECORD_NO_BITS) + record_no


def read_mail(
    spark: SparkSession, path: str, has_header: bool | Column, has_labels: bool
) -> DataFrame:
    """Parse a CSV file or a folder of CSV files, assigning each record a mail_id in file name order.

    If only some files have a header, pass `has_header` as a condition on the `file` column, which holds the path.
    """
    lines = spark.read.text(path, recursiveFileLookup=True)
    records = parse_records(read_records(lines), F.lit(has_header), F.lit(has_labels))
    files, _ = add_row_numbers(records.select("file").distinct(), ["file"], "file_no")
    numbered = records.join(Lookup.of(files, "file").join_side, "file")
    return numbered.select(
        mail_id(F.col("file_no"), F.col("record_no")).alias("mail_id"), *records.columns
    )


def write_splits(mails: DataFrame, path: str) -> None:
    """Write headerless text,label records to `path`/split=<split>, preserving row order and the exact text."""
    writer = mails.select(
        "split", F.coalesce("text", F.lit("")).alias("text"), "label"
    ).write.partitionBy("split")
    with concurrent_output_writers(mails.sparkSession, 2):
        writer.csv(
            path,
            escape='"',
            quoteAll=True,
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )


def _resolve_block_start_states(parts: DataFrame) -> Lookup:
    """Compute whether each block `begins_inside` a quoted field, and its offsets `earlier_records` and `earlier_lines`.

    Each block is parsed twice, starting outside and inside quotes. If both parses end in the same state, the block
    resets the quote state to it. Otherwise, it toggles the state if and only if `from_outside` leaves a quote open.
    """
    end_states = (
        F.max_by(name, "first_line").alias(name)
        for name in ("from_outside", "from_inside")
    )
    blocks = parts.groupBy(*_BLOCK).agg(F.sum("lines").alias("lines"), *end_states)
    preceding_blocks = (
        Window.partitionBy("file")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    blocks = blocks.withColumn(
        "flips", F.count_if(~F.col("from_outside.closes")).over(preceding_blocks)
    )
    flips_at_reset = F.max(
        F.when(
            F.col("from_outside.closes") == F.col("from_inside.closes"), F.col("flips")
        )
    ).over(preceding_blocks)
    blocks = blocks.withColumn(
        "begins_inside", (F.col("flips") - F.zeroifnull(flips_at_reset)) % 2 == 1
    )
    records_started = F.when(
        F.col("begins_inside"), F.col("from_inside.begun")
    ).otherwise(F.col("from_outside.begun"))
    block_counts = {"earlier_records": records_started, "earlier_lines": F.col("lines")}
    offsets = (
        F.zeroifnull(F.sum(value).over(preceding_blocks)).alias(name)
        for name, value in block_counts.items()
    )
    return Lookup.of(blocks.select(*_BLOCK, "begins_inside", *offsets), *_BLOCK)


def _reassemble_records(parts: DataFrame) -> DataFrame:
    """Concatenate the parts of each well-formed record, and explode broken records into lines."""
    aggregates = (
        F.bool_or("closes").alias("is_closed"),
        F.sum("bytes").alias("size"),
        F.min("first_line").alias("start"),
    )
    is_broken = ~F.col("is_closed")
    oversized_files = F.collect_set(
        F.when(~is_broken & (F.col("size") > LARGEST_RECORD_BYTES), F.col("file"))
    )
    record_stats = Lookup.of(
        parts.groupBy(*_RECORD).agg(*aggregates), *_RECORD, too_large=oversized_files
    )
    if record_stats.totals["too_large"]:
        raise RecordTooLargeError(sorted(record_stats.totals["too_large"]))
    parts = record_stats.attach(parts)

    sorted_parts = F.sort_array(F.collect_list(F.struct("first_line", "record")))[
        "record"
    ]
    well_formed = (
        parts.filter(~is_broken)
        .groupBy(*_RECORD)
        .agg(F.array_join(sorted_parts, "\n").alias("record"))
    )
    broken_lines = parts.filter(is_broken).select(
        "*", F.posexplode(F.split("record", "\n")).alias("place", "line")
    )
    line_no = F.col("first_line") + F.col("place") - F.col("start") + 1
    broken_lines = broken_lines.select(
        *_RECORD, F.col("line").alias("record"), line_no.alias("broken_line")
    )
    return well_formed.unionByName(broken_lines, allowMissingColumns=True)


def _unquote_field(field: Column) -> Column:
    quoted_content = F.replace(
        F.regexp_extract(field, rf'\A"({_QUOTED_CONTENT_PATTERN})', 1),
        F.lit('""'),
        F.lit('"'),
    )
    suffix = F.regexp_replace(field, rf'\A"{_QUOTED_CONTENT_PATTERN}"?', "")
    return F.when(field.startswith('"'), F.concat(quoted_content, suffix)).otherwise(
        field
    )
