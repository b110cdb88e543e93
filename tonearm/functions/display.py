"""Locale-independent formatting of values for display."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_KIB = 1024
_MIB = 1024 * 1024


def format_fixed_point(value: Column, scale: int) -> Column:
    """Format a number with exactly ``scale`` decimal places, rounding half away from zero."""
    return F.format_string(f"%.{scale}f", F.round(value.cast("double"), scale))


def duration_text(milliseconds: Column) -> Column:
    """Format a duration as ``m:ss``. Both parts are floored, and the minutes may exceed 59."""
    total_seconds = F.floor(milliseconds / 1000)
    seconds_part = F.lpad(F.pmod(total_seconds, 60).cast("string"), 2, "0")
    return F.concat(
        F.floor(total_seconds / 60).cast("string"), F.lit(":"), seconds_part
    )


def size_label(size_bytes: Column) -> Column:
    """Format a file size, such as ``1023 B``, ``1.0 KB`` or ``1.4 MB``."""
    return (
        F.when(size_bytes < _KIB, F.concat(size_bytes.cast("string"), F.lit(" B")))
        .when(
            size_bytes < _MIB,
            F.concat(format_fixed_point(size_bytes / _KIB, 1), F.lit(" KB")),
        )
        .otherwise(F.concat(format_fixed_point(size_bytes / _MIB, 1), F.lit(" MB")))
    )


def format_count(count: Column, noun: str) -> Column:
    """Format a count with a singular or plural noun, such as ``1 track`` or ``12 tracks``."""
    return F.concat(
        count.cast("string"), F.when(count == 1, f" {noun}").otherwise(f" {noun}s")
    )
