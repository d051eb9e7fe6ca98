"""Text cleaning."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Bounds of the basic Han ideographs (U+4E00 to U+9FA5), and their range for use in a regex character class.
FIRST_HAN, LAST_HAN = "一", "龥"
HAN_RANGE = f"{FIRST_HAN}-{LAST_HAN}"


def clean_text(text: Column, kept: str = HAN_RANGE) -> Column:
    """Remove every character outside the regex character class `kept`. Null becomes ''.

    No separator is left behind, which restores words that spammers obfuscate with inserted symbols.
    """
    return F.regexp_replace(F.coalesce(text, F.lit("")), f"[^{kept}]+", "")


def is_han(word: Column) -> Column:
    """Check whether a word consists only of basic Han ideographs, and so can occur in cleaned text."""
    return word.rlike(rf"\A[{HAN_RANGE}]+\z")


def extract_words(text: Column) -> Column:
    """Tokenize text in a space-separated language into maximal runs of Unicode letters."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(r"\p{L}+"), 0)


def strip_whitespace(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.regexp_replace(text, r"(?U)\A\s+|\s+\z", "")
