"""Strict timestamp parsing. Timestamps are ``timestamp_ntz``, so the session time zone is ignored."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tonearm.functions.text import non_empty

_MONTHS = "Jan,Feb,Mar,Apr,May,Jun,Jul,Aug,Sep,Oct,Nov,Dec"
_YEAR_PATTERN = r"(?!0000)\d{4}"
_HOUR_PATTERN = r"(?:[01]\d|2[0-3])"
_TIME_OF_DAY_PATTERN = rf"{_HOUR_PATTERN}:[0-5]\d:[0-5]\d"
_ISO_TIME_PATTERN = rf"^({_YEAR_PATTERN}-\d\d-\d\d(?:\z|[T ]{_TIME_OF_DAY_PATTERN}(?:\.\d++)?))(?:Z|[+-]{_HOUR_PATTERN}:[0-5]\d)?\z"
_LOG_TIME_PATTERN = rf"^\d\d/[A-Z][a-z]{{2}}/{_YEAR_PATTERN}:{_TIME_OF_DAY_PATTERN} [+-]{_HOUR_PATTERN}[0-5]\d\z"


def clock_time(text: Column | str) -> Column:
    """Parse an ISO 8601 date or timestamp, ignoring its UTC offset; return null if invalid."""
    return non_empty(F.regexp_extract(text, _ISO_TIME_PATTERN, 1)).try_cast(
        "timestamp_ntz"
    )


def log_time_utc(text: Column) -> Column:
    """Parse a log timestamp like ``27/Feb/2025:07:29:54 +0100`` to UTC; return null if invalid."""

    def extract_int(start: int, length: int = 2) -> Column:
        return F.substring(text, start, length).cast("int")

    month = F.find_in_set(F.substring(text, 4, 3), F.lit(_MONTHS))
    local_time = F.try_make_timestamp_ntz(
        extract_int(8, 4),
        month,
        extract_int(1),
        extract_int(13),
        extract_int(16),
        extract_int(19),
    )
    sign = F.when(F.substring(text, 22, 1) == "-", -1).otherwise(1)
    utc_offset = F.make_dt_interval(
        mins=sign * (extract_int(23) * 60 + extract_int(25))
    )
    return F.when(text.rlike(_LOG_TIME_PATTERN), local_time - utc_offset)


def epoch() -> Column:
    """Return the Unix epoch as a ``timestamp_ntz`` literal."""
    return F.lit("1970-01-01").cast("timestamp_ntz")


def seconds(count: int) -> Column:
    """Return a day-time interval of ``count`` seconds."""
    return F.make_dt_interval(secs=F.lit(count))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds from ``start`` to ``end``, including fractional seconds."""
    return (end - start).cast("decimal(18, 6)")


def time_bucket(timestamp: Column, width_seconds: int) -> Column:
    """Return the index of the fixed-width, epoch-aligned bucket that contains the timestamp."""
    return F.floor(
        F.floor(seconds_between(epoch(), timestamp)).cast("bigint") / width_seconds
    )
