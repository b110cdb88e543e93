"""Recover tracks from the legacy export, where unescaped tabs shifted the fields after them.

Only the album and title can contain tabs. Each way of splitting a line's extra tabs between the
two is a candidate parse, which is validated against the types of the fields between them.
"""

from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonearm import schemas
from tonearm.functions.numbers import finite_float, parse_long
from tonearm.operators.columns import convert_columns, with_computed
from tonearm.sources.warehouse import TABLE_SCHEMAS

NULL_MARKERS = ("null", r"\N")

_TRACK_COLUMNS = TABLE_SCHEMAS["tracks"].names
_ALBUM = _TRACK_COLUMNS.index("album_name")
_TITLE = _TRACK_COLUMNS.index("track_name")
_NO_PADDING_PATTERN = r"[^\s\S]"


def _parse_boolean(cell: Column) -> Column:
    return F.when(cell.rlike(r"(?i)^(?:true|false|1|0)\z"), cell.try_cast("boolean"))


_COLUMN_PARSERS: dict[tuple[str, ...], Callable[[Column], Column]] = {
    ("explicit",): _parse_boolean,
    ("id", "genre_id"): lambda cell: parse_long(cell, _NO_PADDING_PATTERN),
    schemas.INT_MEASURES: lambda cell: parse_long(cell, _NO_PADDING_PATTERN).try_cast(
        "int"
    ),
    schemas.FLOAT_MEASURES: lambda cell: finite_float(cell, _NO_PADDING_PATTERN),
}


def recover_lines(lines: DataFrame) -> DataFrame:
    """Return each ``file_name`` and ``line`` with its number of valid parses as ``readings``.

    Track columns are populated only when exactly one parse is valid. ``repaired`` flags lines with
    extra tabs. Text is neither trimmed nor unescaped.
    """
    tokenized = with_computed(
        lines.select("file_name", "line"), "pieces", F.split("line", "\t")
    )
    extra_tabs = F.size("pieces") - len(_TRACK_COLUMNS)

    def extract_field(name: str, album_tabs: Column) -> Column:
        index = _TRACK_COLUMNS.index(name)
        offset = (
            F.lit(0)
            if index <= _ALBUM
            else album_tabs if index <= _TITLE else extra_tabs
        )
        if index not in (_ALBUM, _TITLE):
            return F.get("pieces", index + offset)
        field_tabs = album_tabs if index == _ALBUM else extra_tabs - album_tabs
        return F.array_join(F.slice("pieces", index + offset + 1, field_tabs + 1), "\t")

    def is_valid_split(album_tabs: Column) -> Column:
        def all_parseable(
            names: tuple[str, ...], parser: Callable[[Column], Column]
        ) -> Column:
            fields = F.array(*(extract_field(name, album_tabs) for name in names))
            return F.forall(
                fields, lambda text: text.isin(*NULL_MARKERS) | parser(text).isNotNull()
            )

        required_columns = schemas.REQUIRED_COLUMNS["tracks"]
        not_null_checks = [
            ~extract_field(name, album_tabs).isin(*NULL_MARKERS)
            for name in required_columns
        ]
        return reduce(
            and_,
            [
                *not_null_checks,
                *(all_parseable(*entry) for entry in _COLUMN_PARSERS.items()),
            ],
        )

    valid_splits = F.when(
        extra_tabs >= 0, F.filter(F.sequence(F.lit(0), extra_tabs), is_valid_split)
    )
    parse_count = F.zeroifnull(F.array_size("divisions"))
    parsed = with_computed(tokenized, "divisions", valid_splits).select(
        "file_name",
        "line",
        parse_count.alias("readings"),
        *(
            F.when(parse_count == 1, extract_field(name, F.get("divisions", 0))).alias(
                name
            )
            for name in _TRACK_COLUMNS
        ),
        (extra_tabs > 0).alias("repaired"),
    )
    parsed = parsed.replace(
        list(NULL_MARKERS), None, ["track_id", "track_name", "album_name"]
    )
    for names, parser in _COLUMN_PARSERS.items():
        parsed = convert_columns(parsed, names, parser)
    return parsed
