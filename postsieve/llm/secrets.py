"""Secret detection and redaction using only DataFrame operations, with no shuffle.

Three regexes detect secrets with a known format. Any other long run of key-like characters is tested for randomness,
and reported as kind `random` if it is significant after false discovery rate control over its document's candidates.
A document's result therefore never depends on the rest of the corpus. Offsets are 0-based code points, end exclusive.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postsieve.llm.expressions import (
    extract_substrings,
    let,
    find_regex_matches,
    prefix_scan,
)
from postsieve.llm.randomness import select_significant_candidates, p_value

SECRET_KINDS = ("assign", "access", "hex", "random")

# Known formats: a value assigned to a credential-like name, an access key id, and a long hex string.
_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_ASSIGNED_VALUE_LENGTH = 12
_ACCESS_KEY_PATTERN = r"AKIA[A-Z0-9]{14,}"
_HEX_PATTERN = r"[0-9a-f]{16,}"
# Require a digit or a lowercase-to-uppercase transition, which excludes plain and hyphenated words.
_CANDIDATE_PATTERN = (
    r"(?<![\w+/-])(?=[\w+/-]{16})(?=[\w+/-]*?(?:[0-9]|[a-z][A-Z]))[\w+/-]+"
)
# Keys often follow a prefix or appear in a path, so a candidate's long alphanumeric parts are tested too.
_CANDIDATE_PART_PATTERN = r"[A-Za-z0-9]{16,}"


def secret_spans(
    text: Column, false_discovery_rate: float = 0.05, with_names: bool = False
) -> Column:
    """Return an array of (start, end, kind) structs, sorted by start and then kind.

    `random` spans contained in another span are dropped. An `assign` span covers only the value or, if `with_names` is
    set, the whole match starting at the credential-like name.
    """

    def find_spans(content: Column) -> Column:
        pattern_spans = F.concat(
            _find_assignment_spans(content, with_names),
            _find_pattern_spans(content, _ACCESS_KEY_PATTERN, "access"),
            _find_pattern_spans(content, _HEX_PATTERN, "hex"),
        )
        significant = select_significant_candidates(
            _find_random_candidates(content), false_discovery_rate
        )
        all_spans = F.concat(
            pattern_spans,
            F.transform(
                significant,
                lambda candidate: _make_span(
                    "random", candidate["end"] - candidate["start"], candidate["end"]
                ),
            ),
        )
        return F.transform(
            F.array_sort(_drop_nested_random_spans(all_spans)), _with_kind_name
        )

    return let(F.coalesce(text.cast("string"), F.lit("")), find_spans)


def find_secrets(
    docs: DataFrame, false_discovery_rate: float = 0.05, with_names: bool = False
) -> DataFrame:
    """Return doc_id and spans for every input row, even if its doc_id is duplicated or null.

    A null text has no spans. Spans with the same start are ordered by kind. Very long texts and character runs are
    scanned in full, in linear time and with about 50 times their size in memory. Empty input returns no rows. Other
    columns are ignored. See `secret_spans` for `with_names`.
    """
    return docs.select(
        "doc_id",
        _evaluate_once(
            secret_spans(F.col("text"), false_discovery_rate, with_names)
        ).alias("spans"),
    )


def redact_secrets(
    docs: DataFrame, replacement: str = "[SECRET]", false_discovery_rate: float = 0.05
) -> DataFrame:
    """Replace each group of overlapping or adjacent secret spans with `replacement`, keeping all rows and columns.

    Null texts and texts without secrets are unchanged. An n_chars column, if present, is updated for redacted rows.
    """
    text = F.col("text").cast("string")
    redacted = let(
        secret_spans(text, false_discovery_rate),
        lambda spans: _redact_spans(text, spans, replacement),
    )
    rows = docs.select(
        F.struct("*").alias("row"), _evaluate_once(redacted).alias("redacted")
    )
    updated_cols = {"text": F.col("redacted"), "n_chars": F.length("redacted")}
    original_cols = {name: F.col("row")[name] for name in docs.columns}
    return rows.select(
        *(
            (
                F.coalesce(updated_cols[n], original_cols[n])
                if n in updated_cols
                else original_cols[n]
            ).alias(n)
            for n in original_cols
        )
    )


def _evaluate_once(value: Column) -> Column:
    """Wrap `value` in a generator, which unlike a projection is not inlined into downstream filters by the optimiser."""
    return F.explode_outer(F.array(value))


def _make_span(kind: str, length: Column, end: Column) -> Column:
    return F.struct(
        (end - length).alias("start"),
        F.lit(SECRET_KINDS.index(kind)).alias("rank"),
        end.alias("end"),
    )


def _with_kind_name(span: Column) -> Column:
    kind = F.lit(list(SECRET_KINDS))[span["rank"]]
    return F.struct(
        span["start"].alias("start"), span["end"].alias("end"), kind.alias("kind")
    )


def _find_pattern_spans(text: Column, pattern: str, kind: str) -> Column:
    return F.transform(
        find_regex_matches(text, pattern),
        lambda match: _make_span(kind, F.length(match["found"]), match["end"]),
    )


def _find_assignment_spans(text: Column, with_names: bool) -> Column:
    """Return the `assign` spans. Short values are filtered after matching, so they still suppress overlapping matches."""

    def extract_value(match: Column) -> Column:
        return F.regexp_extract(match["found"], _ASSIGNMENT_PATTERN, 2)

    def to_span(match: Column) -> Column:
        return _make_span(
            "assign",
            F.length(match["found"] if with_names else extract_value(match)),
            match["end"],
        )

    valid_matches = F.filter(
        find_regex_matches(text, _ASSIGNMENT_PATTERN),
        lambda match: F.length(extract_value(match)) >= _MIN_ASSIGNED_VALUE_LENGTH,
    )
    return F.transform(valid_matches, to_span)


def _find_random_candidates(text: Column) -> Column:
    def expand_with_parts(match: Column) -> Column:
        def find_parts(offset: Column) -> Column:
            return F.transform(
                find_regex_matches(match["found"], _CANDIDATE_PART_PATTERN),
                lambda part: part.withField("end", offset + part["end"]),
            )

        parts = let(match["end"] - F.length(match["found"]), find_parts)
        return F.when(
            match["found"].rlike("[_+/-]"), F.array_prepend(parts, match)
        ).otherwise(F.array(match))

    def score_candidate(match: Column) -> Column:
        start = match["end"] - F.length(match["found"])
        return F.struct(
            p_value(match["found"]).alias("p"),
            start.alias("start"),
            match["end"].alias("end"),
        )

    return F.transform(
        F.flatten(
            F.transform(find_regex_matches(text, _CANDIDATE_PATTERN), expand_with_parts)
        ),
        score_candidate,
    )


def _drop_nested_random_spans(spans: Column) -> Column:
    def with_sort_key(span: Column) -> Column:
        return F.struct(
            span["start"].alias("start"),
            (-span["end"]).alias("shorter"),
            span.alias("span"),
        )

    def drop_nested(sorted_spans: Column, max_ends: Column) -> Column:
        random_rank = SECRET_KINDS.index("random")
        return F.filter(
            sorted_spans,
            lambda s, i: (s["rank"] < random_rank)
            | (s["end"] > F.zeroifnull(F.get(max_ends, i - 1))),
        )

    outermost_first = F.array_sort(F.transform(spans, with_sort_key))["span"]
    return let(
        outermost_first,
        lambda sorted_spans: let(
            prefix_scan(sorted_spans["end"], F.greatest),
            lambda max_ends: drop_nested(sorted_spans, max_ends),
        ),
    )


def _redact_spans(text: Column, spans: Column, replacement: str) -> Column:
    """Return the redacted text, or null if there are no spans."""
    starts = F.array_prepend(prefix_scan(spans["end"], F.greatest), 0)
    segments = extract_substrings(
        text, starts, F.array_append(spans["start"], F.length(text))
    )
    retained_segments = F.filter(
        segments, lambda segment, i: (segment != "") | (i == 0) | (i == F.size(spans))
    )
    return F.when(F.size(spans) > 0, F.array_join(retained_segments, replacement))
