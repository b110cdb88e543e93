"""A forward as-of join, which matches each event to the next event of another kind."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tonearm.functions.times import seconds, time_bucket
from tonearm.operators.skew import find_hot_keys, apply_with_skew_split

_SLOT_SECONDS = 10


def join_as_of_forward(
    left: DataFrame,
    right: DataFrame,
    key: str,
    time_col: str,
    within_seconds: int,
    hot: list | None = None,
) -> DataFrame:
    """Add a ``next`` struct to each left row, holding the next right row with the same key.

    The right row must be zero to ``within_seconds`` later, inclusive; otherwise ``next`` is null.
    Ties are broken by the remaining right columns, ascending and in column order. Keys and
    timestamps must not be null. Both sides are scanned once in reverse time order, without
    generating candidate pairs.
    """
    payload = F.struct(
        time_col, *(name for name in right.columns if name not in (key, time_col))
    )
    timeline = left.withColumn("_left", F.lit(True)).unionByName(
        right.select(key, time_col, payload.alias("next")), allowMissingColumns=True
    )
    matched = apply_with_skew_split(
        timeline,
        key,
        find_hot_keys(timeline, key) if hot is None else hot,
        whole=lambda df: df.withColumn("next", _earliest_from([key], time_col)).filter(
            "_left"
        ),
        sliced=lambda df: _match_in_slots(df, key, time_col),
    )
    within_tolerance = F.col("next")[time_col] <= F.col(time_col) + seconds(
        within_seconds
    )
    return matched.select(
        *left.columns, F.when(within_tolerance, F.col("next")).alias("next")
    )


def _earliest_from(keys: list[str], order_col: str) -> Column:
    """Return the minimum ``next`` at or after each row, ordered by ``order_col``."""
    return F.min("next").over(Window.partitionBy(*keys).orderBy(F.desc(order_col)))


def _match_in_slots(timeline: DataFrame, key: str, time_col: str) -> DataFrame:
    """Match within short time buckets, falling back to the first right row of any later bucket."""
    timestamps = (
        timeline.groupBy(key, time_col)
        .agg(F.min("next").alias("next"))
        .withColumn("_slot", time_bucket(F.col(time_col), _SLOT_SECONDS))
    )
    later_buckets = (
        Window.partitionBy(key)
        .orderBy(F.desc("_slot"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    fallbacks = (
        timestamps.groupBy(key, "_slot")
        .agg(F.min("next").alias("next"))
        .select(key, "_slot", F.min("next").over(later_buckets).alias("_later"))
    )
    matches = timestamps.join(fallbacks, [key, "_slot"]).select(
        key,
        time_col,
        F.coalesce(_earliest_from([key, "_slot"], time_col), "_later").alias("next"),
    )
    return timeline.filter("_left").drop("next").join(matches, [key, time_col])
