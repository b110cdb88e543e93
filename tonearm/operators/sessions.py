"""Sessionization of each key's events by inactivity gap."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tonearm.functions.times import seconds, time_bucket
from tonearm.operators.skew import find_hot_keys, apply_with_skew_split
from tonearm.workspace import materialize


def with_session_start(
    intervals_df: DataFrame, key: str, start_col: str, end_col: str, gap_seconds: int
) -> DataFrame:
    """Add ``session_start`` to time intervals, which may overlap.

    An interval begins a new session if it starts over ``gap_seconds`` after all earlier ones end.
    """
    window = Window.partitionBy(key).orderBy(start_col)
    max_prior_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = max_prior_end.isNull() | (
        F.col(start_col) > max_prior_end + seconds(gap_seconds)
    )
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    marked_df = intervals_df.withColumn(
        "session_start", F.when(is_new_session, F.col(start_col))
    )
    return marked_df.withColumn(
        "session_start", F.max("session_start").over(running_window)
    )


def aggregate_time_slots(
    events_df: DataFrame,
    key: str,
    time_col: str,
    gap_seconds: int,
    aggregations: Sequence[Column] = (),
) -> DataFrame:
    """Aggregate events by key and time ``slot``, with ``first_seen`` and ``last_seen``.

    Slots are ``gap_seconds`` wide, so a slot's events share a session and can be sessionized as one
    row. The number of slots per key is bounded by the time range rather than by event volume.
    """
    return events_df.groupBy(
        key, time_bucket(F.col(time_col), gap_seconds).alias("slot")
    ).agg(
        F.min(time_col).alias("first_seen"),
        F.max(time_col).alias("last_seen"),
        *aggregations
    )


def sessionize(
    events_df: DataFrame,
    key: str,
    time_col: str,
    gap_seconds: int,
    aggregations: Sequence[Column],
    hot: list | None = None,
) -> DataFrame:
    """Return one row per session: its key, ``session_start``, ``session_end`` and aggregations.

    A gap of exactly ``gap_seconds`` continues a session. Regular keys take a single shuffle. A hot
    key's events are never sorted in one task: they get their session from a join on the time slot.
    """

    def aggregate_sessions(sessionized_df: DataFrame) -> DataFrame:
        return sessionized_df.groupBy(key, "session_start").agg(
            F.max(time_col).alias("session_end"), *aggregations
        )

    def sessionize_regular_keys(df: DataFrame) -> DataFrame:
        return aggregate_sessions(
            with_session_start(df, key, time_col, time_col, gap_seconds)
        )

    def sessionize_hot_keys(df: DataFrame) -> DataFrame:
        intervals_df = aggregate_time_slots(df, key, time_col, gap_seconds)
        slots_df = with_session_start(
            intervals_df, key, "first_seen", "last_seen", gap_seconds
        )
        slots_df = materialize(slots_df.select(key, "slot", "session_start"), "slots")
        slotted_events_df = df.withColumn(
            "slot", time_bucket(F.col(time_col), gap_seconds)
        )
        return aggregate_sessions(slotted_events_df.join(slots_df, [key, "slot"]))

    return apply_with_skew_split(
        events_df,
        key,
        find_hot_keys(events_df, key) if hot is None else hot,
        sessionize_regular_keys,
        sessionize_hot_keys,
    )
