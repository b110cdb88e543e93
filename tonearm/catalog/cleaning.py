"""Cast raw deliveries and legacy exports to typed columns without failing on malformed values."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonearm import schemas
from tonearm.functions.numbers import finite_float, truncated_int, parse_long
from tonearm.functions.text import strip
from tonearm.operators.columns import convert_columns
from tonearm.sources.warehouse import TABLE_SCHEMAS

# Strings that spreadsheets and data tools write for missing values.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "<NA>",
    "None",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_TEXT_COLUMNS = tuple(
    name for name in schemas.DELIVERY_COLUMNS if name not in schemas.TRACK_MEASURES
)

# Maximum valid value for numeric columns, or maximum length for text columns.
_UPPER_BOUNDS = {
    "popularity": 100,
    **dict.fromkeys(schemas.AUDIO_FEATURES, 1),
    **{
        name: schemas.MAX_TEXT_LENGTHS[name]
        for name in ("track_id", "track_name", "album_name")
    },
    "track_genre": schemas.MAX_TEXT_LENGTHS["genre_name"],
    "artists": schemas.MAX_TEXT_LENGTHS["artist_name"],
}
_AUDIT_STATUSES = ("missing", "unreadable", "out_of_range", "accepted")


def _nullify_missing(cell: Column, markers: Sequence[str]) -> Column:
    return F.when(~cell.isin(*markers), cell) if markers else cell


def _matches_word(cell: Column, pattern: str) -> Column:
    return cell.rlike(
        rf"(?i)^\p{{IsWhite_Space}}*+(?:{pattern})\p{{IsWhite_Space}}*+\z"
    )


def artist_names(cell: Column | str) -> Column:
    """Split a semicolon-separated list into trimmed names, keeping empty strings."""
    return F.transform(F.split(cell, ";"), strip)


def clean_delivery(
    raw_df: DataFrame, markers: Sequence[str] = MISSING_MARKERS
) -> DataFrame:
    """Cast a delivery's columns to their types without dropping rows or altering text.

    Missing and unparseable values become null. Integers are truncated toward zero, and ``explicit``
    is true only for the word "true". Ranges are not validated; use `audit_delivery` for that.
    """
    cleaned = raw_df.select("line_no", "id", *schemas.DELIVERY_COLUMNS).withColumns(
        {
            **{name: _nullify_missing(F.col(name), markers) for name in _TEXT_COLUMNS},
            "explicit": _matches_word(
                _nullify_missing(F.col("explicit"), markers), "true"
            ),
        }
    )
    # Most markers already fail numeric parsing; only numeric ones like -999 need an explicit check.
    numeric_markers = [
        marker for marker in markers if re.fullmatch(r"[\s\d.eE+-]+", marker)
    ]
    cleaned = convert_columns(
        cleaned,
        schemas.INT_MEASURES,
        lambda cell: truncated_int(_nullify_missing(cell, numeric_markers)),
    )
    return convert_columns(
        cleaned,
        schemas.FLOAT_MEASURES,
        lambda cell: finite_float(_nullify_missing(cell, numeric_markers)),
    )


def audit_delivery(
    raw_df: DataFrame, markers: Sequence[str] = MISSING_MARKERS
) -> DataFrame:
    """Count the missing, unparseable, out-of-range and accepted values in each column."""
    column_name = F.col("column_name")
    cell = F.col("cell")
    size = F.col("size")
    value_or_length = (
        F.when(
            column_name.isin(*schemas.FLOAT_MEASURES), finite_float(cell).cast("double")
        )
        .when(column_name.isin(*schemas.INT_MEASURES), truncated_int(cell))
        .when(column_name == "explicit", F.when(_matches_word(cell, "true|false"), 0))
        .when(
            column_name == "artists",
            F.array_max(F.transform(artist_names(cell), F.length)),
        )
        .otherwise(F.length(cell))
    )
    upper_bound = F.map_from_arrays(
        F.lit(list(_UPPER_BOUNDS)), F.lit(list(_UPPER_BOUNDS.values()))
    )[column_name]
    status = (
        F.when(_nullify_missing(cell, markers).isNull(), "missing")
        .when(size.isNull(), "unreadable")
        .when(upper_bound.isNotNull() & ~size.between(0, upper_bound), "out_of_range")
        .otherwise("accepted")
    )
    unpivoted = raw_df.unpivot(
        [], list(schemas.DELIVERY_COLUMNS), "column_name", "cell"
    )
    statuses = unpivoted.withColumn("size", value_or_length).select(
        column_name, status.alias("verdict")
    )
    all_columns = raw_df.sparkSession.tvf.explode(F.lit(list(schemas.DELIVERY_COLUMNS)))
    return (
        statuses.unionByName(all_columns.toDF("column_name"), allowMissingColumns=True)
        .groupBy(column_name)
        .agg(
            *(
                F.count_if(F.col("verdict") == name).alias(name)
                for name in _AUDIT_STATUSES
            )
        )
    )


def parse_legacy_lines(lines: DataFrame) -> DataFrame:
    """Parse a legacy unquoted TSV export of tracks by field position, one row per line.

    A tab or line feed in a title shifted or split the record on export. Such records are not
    repaired, but ``field_count`` identifies them. Missing and unparseable fields become null.
    """
    column_names = TABLE_SCHEMAS["tracks"].names
    parsed = lines.select("file_name", F.split("line", "\t").alias("fields")).select(
        "file_name",
        F.size("fields").alias("field_count"),
        *(
            F.get("fields", index).alias(name)
            for index, name in enumerate(column_names)
        ),
    )
    explicit = F.col("explicit")
    parsed = parsed.replace(
        r"\N", None, ["track_id", "track_name", "album_name"]
    ).withColumn(
        "explicit",
        F.when(explicit.rlike(r"(?i)^(?:true|false)\z"), explicit.cast("boolean")),
    )
    parsed = convert_columns(
        parsed, ["id", "genre_id"], lambda field: parse_long(field, " ")
    )
    parsed = convert_columns(
        parsed, schemas.FLOAT_MEASURES, lambda field: finite_float(field, " ")
    )
    return convert_columns(
        parsed,
        schemas.INT_MEASURES,
        lambda field: parse_long(field, " ").try_cast("int"),
    )
