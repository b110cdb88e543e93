"""Exact similarity join for a Levenshtein distance of at most two.

Each reference string is split into `NUM_SEGMENTS` segments. Two edits affect at most two segments,
so the rest appear unchanged in the query string: those before the edits as a prefix, those after as
a suffix, and those in between shifted by at most one position. Both sides derive join keys from the
unchanged segments, and the distance is computed only for matching keys. The number of keys per
string is independent of its length, and each key covers two thirds of the string, so a common word
like "Orchestra" is not a key on its own. This extends the partition filter of Li, Deng, Wang and
Feng, "Pass-Join" (VLDB 2011).

Many strings may still share a key, for example through a long common prefix. The remainders of two
matching strings are also at most two edits apart, so hot keys are split by recursively deriving
keys from the remainders.
"""

from functools import partial, reduce
from itertools import combinations, product
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonearm.operators.skew import salted_lookup
from tonearm.session import get_shuffle_partitions
from tonearm.workspace import materialize

MAX_DISTANCE = 2
NUM_SEGMENTS = 6
HOT_KEY_THRESHOLD = 500


class _EditLayout(NamedTuple):
    """Positions of two edits. Two edits in one segment count as editing it and an adjacent one."""

    first: int  # Indices of the edited segments.
    second: int
    shift: int = 0  # Offset of the segments between the edited ones.
    growth: int = 0  # Net change in string length.


_UNEDITED_LAYOUTS = [
    _EditLayout(*pair) for pair in combinations(range(NUM_SEGMENTS), 2)
]
_EDITED_LAYOUTS = sorted(
    {
        _EditLayout(
            first,
            second,
            first_delta if second > first + 1 else 0,
            first_delta + second_delta,
        )
        for (first, second, *_), first_delta, second_delta in product(
            _UNEDITED_LAYOUTS, (-1, 0, 1), (-1, 0, 1)
        )
    }
)


def fuzzy_join(
    queries: DataFrame,
    query_col: str,
    references: DataFrame,
    reference_col: str,
    hot_key_threshold: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Return the row pairs whose strings are at most two edits apart, with their ``distance``.

    A pair appears once per shared join key, so callers should aggregate or deduplicate the result.
    """
    probes = _with_initial_key(queries, query_col)
    index = _with_initial_key(references, reference_col)
    candidates = []
    while True:
        probes = _refine_keys(probes, _EDITED_LAYOUTS)
        index = _refine_keys(index, _UNEDITED_LAYOUTS)
        key_counts = (
            index.filter(F.length("_rest") > MAX_DISTANCE).groupBy("_key").count()
        )
        hot_keys = materialize(
            key_counts.filter(F.col("count") > hot_key_threshold), "crowded_keys"
        )
        if hot_keys.isEmpty():
            candidates.append(_join_on_key(probes, index))
            break
        cold_probes, probes = _split_by_hot_keys(probes, hot_keys)
        cold_index, index = _split_by_hot_keys(index, hot_keys)
        candidates.append(_join_on_key(cold_probes, cold_index))

    distance = F.levenshtein(query_col, reference_col, MAX_DISTANCE).alias("distance")
    pairs = reduce(DataFrame.union, candidates).select(
        *queries.columns, *references.columns, distance
    )
    return pairs.filter(F.col("distance") >= 0)


def _with_initial_key(df: DataFrame, text_col: str) -> DataFrame:
    return df.withColumns({"_key": F.lit(0), "_rest": F.col(text_col)})


def _split_by_hot_keys(
    df: DataFrame, hot_keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the rows without a hot key and the rows with one, in that order."""
    join_hot_keys = partial(salted_lookup, df, hot_keys, "_key", spread_by="_rest")
    return join_hot_keys("left_anti"), join_hot_keys("left_semi")


def _join_on_key(probes: DataFrame, index: DataFrame) -> DataFrame:
    # Force a sort-merge join: Spark's size estimate ignores the key fan-out and could broadcast.
    return probes.drop("_rest").join(index.drop("_rest").hint("merge"), "_key")


def _refine_keys(df: DataFrame, layouts: list[_EditLayout]) -> DataFrame:
    """Explode rows by layout, moving the unedited segments of ``_rest`` into the ``_key`` hash."""

    def boundary_sql(segment: str, offset: str) -> str:
        return f"int(({segment}) * _known_length div {NUM_SEGMENTS} + {offset})"

    boundaries = [
        "0",
        boundary_sql("_first", "0"),
        boundary_sql("_first + 1", "_shift"),
        boundary_sql("_second", "_shift"),
        boundary_sql("_second + 1", "_growth"),
        "length(_rest)",
    ]

    def substr_sql(start: int, end: int) -> str:
        return f"substr(_rest, {boundaries[start]} + 1, {boundaries[end]} - {boundaries[start]})"

    unedited_sql = ", ".join((substr_sql(0, 1), substr_sql(2, 3), substr_sql(4, 5)))
    edited_sql = f"if(_second = _first + 1, {substr_sql(1, 4)}, {substr_sql(1, 2)} || {substr_sql(3, 4)})"
    layouts_sql = ", ".join(str(tuple(layout)) for layout in layouts)
    return (
        df.repartition(get_shuffle_partitions(df.sparkSession), *df.columns)
        .selectExpr(
            "*", f"inline(array({layouts_sql})) AS (_first, _second, _shift, _growth)"
        )
        .withColumn("_known_length", F.length("_rest") - F.col("_growth"))
        .filter(F.col("_known_length") >= 0)
        .select(
            *df.drop("_key", "_rest").columns,
            F.expr(
                f"xxhash64(_key, _known_length, _first, _second, {unedited_sql})"
            ).alias("_key"),
            F.expr(edited_sql).alias("_rest"),
        )
    )
