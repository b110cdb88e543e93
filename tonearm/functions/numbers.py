"""Number parsing that returns null on invalid input, and rounding helpers shared by reports."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from tonearm.functions.binding import let
from tonearm.functions.text import non_empty

MS_PER_HOUR = 3_600_000

_INTEGER_PATTERN = r"[+-]?\d++"
_DECIMAL_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
_NUMBER_PARTS_PATTERN = r"([+-]?)(\d*)\.?(\d*)[eE]?(.*)"
_WHITESPACE_PATTERN = r"\p{IsWhite_Space}"


def _extract_number(text: Column | str, pattern: str, padding: str) -> Column:
    """Return the text without its padding if it matches ``pattern``, otherwise null.

    A cast alone would accept values such as ``1f`` and ``0x1p3``.
    """
    return let(
        F.regexp_extract(text, rf"^{padding}*+({pattern}){padding}*+\z", 1), non_empty
    )


def finite_float(text: Column | str, padding: str = _WHITESPACE_PATTERN) -> Column:
    """Parse a decimal string as a 32-bit float, or return null if it is invalid or overflows."""
    parsed = _extract_number(text, _DECIMAL_PATTERN, padding).try_cast("float")
    return let(parsed, lambda value: F.when(F.abs(value) < math.inf, value))


def truncated_int(text: Column | str) -> Column:
    """Parse a decimal string as a 32-bit integer, truncating toward zero.

    Return null if it is invalid or overflows. Truncation is done on the string, since a cast to
    double would round 0.99999999999999999999 up first.
    """

    def truncate(number: Column) -> Column:
        is_integer = F.btrim(number, F.lit("+-0123456789")) == ""
        return (
            F.when(is_integer, number)
            .otherwise(_extract_integer_part(number))
            .try_cast("int")
        )

    return let(_extract_number(text, _DECIMAL_PATTERN, _WHITESPACE_PATTERN), truncate)


def _extract_integer_part(number: Column) -> Column:
    """Return the sign and up to 11 significant integer digits, after applying the exponent."""
    sign, integer, fraction, exponent = (
        F.regexp_extract(number, _NUMBER_PARTS_PATTERN, n) for n in (1, 2, 3, 4)
    )
    digits = F.ltrim(F.concat(integer, fraction), F.lit("0"))
    point_position = (
        F.length(digits)
        - F.length(fraction)
        + F.zeroifnull(exponent.try_cast("double"))
    )
    num_digits = F.greatest(F.least(point_position, F.lit(11)), F.lit(0)).cast("int")
    return F.concat(sign, F.lit("0"), F.rpad(digits, num_digits, "0"))


def parse_long(text: Column | str, padding: str = _WHITESPACE_PATTERN) -> Column:
    """Parse optionally signed digits as a 64-bit integer, or return null for any other input."""
    return _extract_number(text, _INTEGER_PATTERN, padding).try_cast("bigint")


def rounded_mean(value: Column | str, scale: int) -> Column:
    """Aggregate function: return the mean of the non-null values, rounded half away from zero."""
    return F.round(F.avg(value), scale)


def hours(milliseconds: Column) -> Column:
    """Convert milliseconds to hours, rounded half away from zero to one decimal place."""
    return F.round(milliseconds.cast("double") / MS_PER_HOUR, 1)


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to the range ``[low, high]``, preserving nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)
