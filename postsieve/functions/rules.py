"""Rule features extracted from raw mail text: messenger contact numbers and the relay address."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from postsieve.functions.labels import HAM, SPAM

# Patterns for a QQ contact number, with and without whitespace around the colon, and for a relay
# address as it appears in a Received header. (?U) enables Unicode matching of digits and whitespace;
# the four information separators (U+001C to U+001F) also count as whitespace.
CONTACT_PATTERN = r"(?U)[qQ][qQ][\s\x1c-\x1f]*:[\s\x1c-\x1f]*(\d+)"
STRICT_CONTACT_PATTERN = r"(?U)[qQ][qQ]:(\d+)"
RELAY_PATTERN = r"(?U)\(\[(\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3})\]\)"


def contact_flag(text: Column, strict: bool = False) -> Column:
    """Return 1 if the text contains a contact number, else 0."""
    return F.when(
        text.rlike(STRICT_CONTACT_PATTERN if strict else CONTACT_PATTERN), 1
    ).otherwise(0)


def extract_first_strict_contact(text: Column) -> Column:
    """Return the first strict match verbatim, such as 'QQ:0123', or null if there is none."""
    return F.regexp_substr(text, F.lit(STRICT_CONTACT_PATTERN))


def extract_contact_numbers(text: Column) -> Column:
    """Return the distinct contact numbers in the text, without normalizing them."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit(CONTACT_PATTERN), 1))


def extract_relay_address(text: Column) -> Column:
    """Return the first relay address verbatim, or null if there is none. Octets are not range-checked."""
    return F.nullif(F.regexp_extract(text, RELAY_PATTERN, 1), F.lit(""))


def subnet(relay: Column) -> Column:
    """Return the first three octets of a relay address."""
    return F.substring_index(relay, ".", 3)


def trust(reputation: Column) -> Column:
    """Map relay reputation to a trust score: +1 for ham, -1 for spam and 0 for unknown."""
    return F.when(reputation == HAM, 1).when(reputation == SPAM, -1).otherwise(0)
