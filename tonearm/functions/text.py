"""String helpers for trimming, normalising and truncating text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Spark has no function for Unicode normalisation, but it ships ICU for its collations.
_NORMALIZER_CLASS = "com.ibm.icu.text.Normalizer"


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace; ``trim`` would leave tabs."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def non_empty(text: Column | str) -> Column:
    """Convert empty strings to null."""
    return F.nullif(text, F.lit(""))


def name_key(name: Column | str) -> Column:
    """Normalise a name for comparison: decompose it, remove combining marks and lowercase it.

    Unlike a collated string, the key is a plain string that can be hashed, broadcast and split into
    substrings. Spark allows ``java_method`` only in projections and filters, so select the key
    as a column before joining or aggregating on it.
    """
    decomposed = F.java_method(
        F.lit(_NORMALIZER_CLASS), F.lit("decompose"), name, F.lit(False)
    )
    has_non_ascii = F.octet_length(name) != F.length(name)
    unaccented = F.regexp_replace(decomposed, r"\p{M}+", "")
    return F.when(has_non_ascii, F.lower(unaccented)).otherwise(F.lower(name))


def truncate_text(text: Column | str, max_length: int) -> Column:
    """Truncate text to ``max_length`` code points, appending ``...`` if it was longer."""
    ellipsis = F.when(F.length(text) > max_length, "...").otherwise("")
    return F.concat(F.substring(text, 1, max_length), ellipsis)


def file_name(path: Column | str) -> Column:
    """Return the part of a path after its last slash."""
    return F.substring_index(path, "/", -1)


def parent_path(path: Column | str) -> Column:
    """Return the part of a path before its last slash, or an empty string if it has none."""
    return F.regexp_extract(path, r"(?s)^(.*)/", 1)


def decode_form_value(value: Column) -> Column:
    """Decode a query-string value; null if an escape is malformed or the bytes aren't UTF-8."""
    # Decoding replaces invalid bytes with U+FFFD, so mask existing occurrences before checking.
    masked = F.regexp_replace(value, "(?i)%EF%BF%BD|\ufffd", ".")
    is_malformed = value.rlike(r"%(?!\p{XDigit}{2})") | F.try_url_decode(
        masked
    ).contains("\ufffd")
    return F.when(~is_malformed, F.try_url_decode(value))
