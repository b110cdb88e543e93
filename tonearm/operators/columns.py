"""Helpers for adding columns that are expensive to compute."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_computed(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column like ``withColumn``, but evaluate its expression exactly once per row.

    Predicate pushdown inlines a regular column's expression into every pushed filter, which would
    parse a line two or three times. Wrapping the expression in a generator blocks the pushdown.
    """
    return df.withColumn(name, F.explode(F.array(value)))


def convert_columns(
    df: DataFrame, columns: Sequence[str], convert: Callable[[Column], Column]
) -> DataFrame:
    """Apply one conversion to several columns of the same type.

    The conversion runs in a single ``transform`` over an array of the values. Repeating it for each
    column would make the generated code too large for the JVM to compile, and several times slower.
    """
    converted = df.withColumn(
        "_cells", F.transform(F.array(*columns), lambda value: convert(value))
    )
    replacements = {
        name: F.expr(f"_cells[{index}]") for index, name in enumerate(columns)
    }
    return converted.withColumns(replacements).drop("_cells")
