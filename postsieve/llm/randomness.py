"""Column expressions that distinguish machine-generated random strings from identifiers and paths.

A string's encoding is the smallest common alphabet that contains all its characters. A battery of tests then measures
how far the string is from a uniform sample of that alphabet. Passing such tests proves nothing, especially for a short
string, so the hypotheses are reversed as in equivalence testing: the null hypothesis is that the string is
human-written and therefore deviates from randomness by some amount *per character*. A small p-value means the string is
too random for a human-written string of its length.
"""

import math
import re
import string
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from postsieve.llm.expressions import let, total

_BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
ENCODINGS = {
    "hex": string.digits + "abcdef",
    "upper hex": string.digits + "ABCDEF",
    "base32": "234567" + string.ascii_uppercase,
    "base36": string.digits + string.ascii_lowercase,
    "upper base36": string.digits + string.ascii_uppercase,
    "base62": _BASE62,
    "base64": _BASE62 + "+/",
    "base64url": _BASE62 + "-_",
    "mixed base64": _BASE62 + "+/-_",
}
# Individual characters are too rare in a short string to reveal bias, so uniformity is also tested on pooled classes.
_POOLED_CHAR_CLASSES = (
    "[0-9]",
    "[aeiou]",
    "[b-df-hj-np-tv-z]",
    "[AEIOU]",
    "[B-DF-HJ-NP-TV-Z]",
    "[+/_-]",
)
# The runs test counts maximal runs of these character classes.
_CHAR_CLASSES = ("[0-9]", "[a-z]", "[A-Z]", "[+/_-]")
# Overrepresented in identifiers: the 12 most common English letters, consonant-vowel pairs and capitalised words.
_NATURAL_TEXT_PATTERNS = {
    "common_letters": ("(?i:[etaoinsrhldc])",),
    "syllables": ("(?i:[b-df-hj-np-tv-z])", "(?i:[aeiou])"),
    "capitalised": ("[A-Z]", "[a-z]", "[a-z]"),
}
# Mean combined statistic of a random string, and the increase per character in nearly all human-written strings.
_CHANCE, _DEPARTURE_PER_CHARACTER = 8.0, 1.5


def _encoding_specs() -> Column:
    def to_struct_sql(alphabet: str) -> str:
        def match_probabilities(patterns: Sequence[str]) -> list[float]:
            return [
                len(re.findall(pattern, alphabet)) / len(alphabet)
                for pattern in patterns
            ]

        pooled_probs = match_probabilities(_POOLED_CHAR_CLASSES)
        class_probs = match_probabilities(_CHAR_CLASSES)
        pattern_fields = ", ".join(
            f"'{name}', {math.prod(match_probabilities(pattern))}D"
            for name, pattern in _NATURAL_TEXT_PATTERNS.items()
        )
        return (
            f"named_struct('alphabet', '{alphabet}', 'cells', array({', '.join(f'{prob}D' for prob in pooled_probs)}), "
            f"{pattern_fields}, "
            f"'two_alike', {sum(prob**2 for prob in class_probs)}D, 'three_alike', {sum(prob**3 for prob in class_probs)}D)"
        )

    return F.expr(f"array({', '.join(map(to_struct_sql, ENCODINGS.values()))})")


def _uniformity_z_score(token: Column, alphabet: Column) -> Column:
    """Return Pearson's chi-squared statistic over individual characters, standardised by its exact mean and variance."""
    n = F.length(token).cast("double")
    k = F.length(alphabet)
    sum_of_squares = total(
        F.transform(
            F.split(alphabet, ""),
            lambda char: (n - F.length(F.replace(token, char))) ** 2,
        )
    )
    return (k * sum_of_squares / n - n - (k - 1)) / F.sqrt(2 * (k - 1) * (1 - 1 / n))


def _pooled_uniformity_z_score(token: Column, class_probs: Column) -> Column:
    """Return Pearson's chi-squared statistic over the pooled character classes present in the alphabet."""
    n = F.length(token)
    counts = F.array(
        *(
            F.regexp_count(token, F.lit(char_class))
            for char_class in _POOLED_CHAR_CLASSES
        )
    )
    return total(
        F.zip_with(
            counts,
            class_probs,
            lambda observed, p: F.zeroifnull(
                F.try_divide((observed - n * p) ** 2, n * p)
            ),
        )
    )


def _runs_z_score(token: Column, p_same_pair: Column, p_same_triple: Column) -> Column:
    """Return the z-score of the number of character class runs."""
    n = F.length(token)
    runs = F.regexp_count(
        token, F.lit("|".join(f"{char_class}+" for char_class in _CHAR_CLASSES))
    )
    variance = (n - 1) * p_same_pair * (1 - p_same_pair) + 2 * (n - 2) * (
        p_same_triple - p_same_pair**2
    )
    return (runs - 1 - (n - 1) * (1 - p_same_pair)) / F.sqrt(variance)


def _serial_correlation_z_score(token: Column, alphabet: Column) -> Column:
    """Return the z-score of the lag-1 autocorrelation of the character values."""
    n_pairs = F.length(token) - 1
    k = F.length(alphabet)
    centred = F.transform(
        F.split(token, ""), lambda char: F.instr(alphabet, char) - (k + 1) / 2
    )
    products = let(
        centred,
        lambda x: F.zip_with(
            F.slice(x, 1, n_pairs), F.slice(x, 2, n_pairs), lambda a, b: a * b
        ),
    )
    return total(products) / ((k**2 - 1) / 12) / F.sqrt(n_pairs)


def _pattern_z_score(
    token: Column, pattern: Sequence[str], match_prob: Column
) -> Column:
    """Return the z-score of a non-self-overlapping pattern's match count, or 0 if the alphabet cannot match it."""
    n_positions = F.length(token) - len(pattern) + 1
    observed = F.regexp_count(token, F.lit("".join(pattern)))
    overlaps = sum(
        F.greatest(n_positions - shift, F.lit(0)) for shift in range(1, len(pattern))
    )
    variance = (
        n_positions * match_prob * (1 - match_prob) - 2 * overlaps * match_prob**2
    )
    return F.zeroifnull(
        F.try_divide(observed - n_positions * match_prob, F.sqrt(variance))
    )


def randomness_statistics(token: Column) -> Column:
    """Return the seven test statistics for a string of two or more characters, or null if it matches no encoding."""

    def compute_statistics(encoding: Column) -> Column:
        statistics = F.struct(
            _uniformity_z_score(token, encoding["alphabet"]).alias("uniformity"),
            _pooled_uniformity_z_score(token, encoding["cells"]).alias(
                "pooled_uniformity"
            ),
            _runs_z_score(token, encoding["two_alike"], encoding["three_alike"]).alias(
                "runs"
            ),
            _serial_correlation_z_score(token, encoding["alphabet"]).alias(
                "serial_correlation"
            ),
            *(
                _pattern_z_score(token, pattern, encoding[name]).alias(name)
                for name, pattern in _NATURAL_TEXT_PATTERNS.items()
            ),
        )
        return F.when(encoding.isNotNull(), statistics)

    return let(
        F.get(
            F.filter(
                _encoding_specs(),
                lambda encoding: F.btrim(token, encoding["alphabet"]) == "",
            ),
            0,
        ),
        compute_statistics,
    )


def p_value(token: Column) -> Column:
    """Return the probability that a human-written string of this length looks this random, or 1 if no encoding matches.

    The combined statistic of a human-written string is approximately noncentral chi-squared, so its square root is
    approximately normal with variance 1. The natural text tests are one-sided, since the absence of those patterns is
    not evidence of an identifier.
    """

    def combined_z_score(statistics: Column) -> Column:
        z_scores = [
            statistics[name] for name in ("uniformity", "runs", "serial_correlation")
        ]
        z_scores += [
            F.greatest(statistics[name], F.lit(0.0)) for name in _NATURAL_TEXT_PATTERNS
        ]
        chi_squared = sum((z**2 for z in z_scores), statistics["pooled_uniformity"])
        return F.sqrt(chi_squared) - F.sqrt(
            _CHANCE - 1 + _DEPARTURE_PER_CHARACTER * F.length(token)
        )

    return F.coalesce(
        let(let(randomness_statistics(token), combined_z_score), _normal_cdf),
        F.lit(1.0),
    )


def _normal_cdf(z: Column) -> Column:
    """Approximate the standard normal CDF to within 0.0002, using the logistic formula of Bowling et al. (2009)."""
    return 1 / (1 + F.exp(-1.5976 * z - 0.07056 * z**3))


def select_significant_candidates(
    candidates: Column, false_discovery_rate: float
) -> Column:
    """Filter an array of structs with `p`, `start` and `end` using the weighted Benjamini-Hochberg procedure.

    A candidate's weight increases with its length (Genovese, Roeder and Wasserman, "False discovery control with
    p-value weighting", 2006), since long strings are rarely human-written.
    """

    def weight(candidate: Column) -> Column:
        return F.log(candidate["end"] - candidate["start"])

    def filter_significant(hypotheses: Column, alpha_per_rank: Column) -> Column:
        sorted_p_values = F.array_sort(
            F.transform(
                hypotheses, lambda candidate: candidate["p"] / weight(candidate)
            )
        )
        max_significant_p = F.array_max(
            F.filter(sorted_p_values, lambda p, i: p <= (i + 1) * alpha_per_rank)
        )
        return let(
            max_significant_p,
            lambda cutoff: F.filter(
                hypotheses,
                lambda candidate: candidate["p"] / weight(candidate) <= cutoff,
            ),
        )

    def apply_fdr_control(hypotheses: Column) -> Column:
        alpha_per_rank = F.try_divide(
            F.lit(false_discovery_rate), total(F.transform(hypotheses, weight))
        )
        return let(alpha_per_rank, lambda alpha: filter_significant(hypotheses, alpha))

    return let(candidates, apply_fdr_control)
