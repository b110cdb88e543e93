"""Metrics based on play order: concurrent playback on shared accounts, and track transitions.

To handle skew, each user's timeline is split into time buckets that are sorted independently. An
account with a third of all plays is therefore spread over as many tasks as it has active buckets.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tonearm.functions.numbers import MS_PER_HOUR
from tonearm.functions.times import epoch, seconds, seconds_between, time_bucket
from tonearm.listening.plays import with_defaults, with_play_time
from tonearm.operators.ranking import top_k_per_group
from tonearm.workspace import materialize

# Longer plays are treated as player errors.
MAX_PLAY_MS = 24 * MS_PER_HOUR
MAX_PAUSE_SECONDS = 1_800

_TIME_BUCKET_MS = 3 * MS_PER_HOUR
_SONG_KEY_COLUMNS = ["artist", "track"]


def _get_timestamped_events(events: DataFrame) -> DataFrame:
    user_events = with_defaults(events.filter(F.col("username") != ""))
    return with_play_time(user_events).filter(F.col("played_at").isNotNull())


def compute_concurrency(events: DataFrame) -> DataFrame:
    """Compute each user's total active time and the time active on two or more platforms at once.

    A play is a half-open interval of length ``ms_played`` that ends at its timestamp, so
    back-to-back plays don't overlap.
    """
    end_ms = F.floor(seconds_between(epoch(), F.col("played_at")) * 1_000).cast("long")
    intervals = _get_timestamped_events(
        events.filter(F.col("ms_played").between(1, MAX_PLAY_MS))
    ).select(
        "username",
        "platform",
        (end_ms - F.col("ms_played")).alias("start"),
        end_ms.alias("end"),
    )
    buckets = F.sequence(
        F.floor(F.col("start") / _TIME_BUCKET_MS),
        F.floor((F.col("end") - 1) / _TIME_BUCKET_MS),
    )
    clipped_start = F.greatest("start", F.col("slot") * _TIME_BUCKET_MS).alias("start")
    clipped_end = F.least("end", (F.col("slot") + 1) * _TIME_BUCKET_MS).alias("end")
    partition_cols = ["username", "slot"]
    bucketed = intervals.withColumn("slot", F.explode(buckets)).select(
        *partition_cols, "platform", clipped_start, clipped_end
    )

    # Trim overlap with earlier plays on the same platform, so no platform is double-counted.
    platform_window = Window.partitionBy(*partition_cols, "platform").orderBy("start")
    max_prev_end = F.max("end").over(
        platform_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    endpoints = F.stack(F.lit(2), "start", F.lit(1), "end", F.lit(-1))
    time_window = Window.partitionBy(*partition_cols).orderBy("at")
    segments = (
        bucketed.repartition(*partition_cols)
        .withColumn("start", F.greatest("start", max_prev_end))
        .filter(F.col("start") < F.col("end"))
        .select(*partition_cols, endpoints.alias("at", "change"))
        .withColumn("platforms", F.sum("change").over(time_window))
        .withColumn("ms", F.lead("at").over(time_window) - F.col("at"))
    )
    is_shared = F.col("platforms") >= 2
    first_shared_seconds = (
        F.min(F.when(is_shared, F.col("at"))).cast("decimal(18, 0)") / 1_000
    )
    return segments.groupBy("username").agg(
        F.sum(F.when(F.col("platforms") >= 1, F.col("ms"))).alias("active_ms"),
        F.zeroifnull(F.sum(F.when(is_shared, F.col("ms")))).alias("shared_ms"),
        F.max("platforms").cast("int").alias("peak_platforms"),
        (epoch() + F.make_dt_interval(secs=first_shared_seconds)).alias(
            "first_shared_at"
        ),
    )


def compute_track_transitions(
    events: DataFrame, k: int = 10, max_pause: int = MAX_PAUSE_SECONDS
) -> DataFrame:
    """For each song, return the top ``k`` other songs played next and their transition ``share``."""
    next_song_cols = [
        F.col(f"next.{name}").alias(f"next_{name}") for name in _SONG_KEY_COLUMNS
    ]
    is_different_song = F.struct("next.artist", "next.track") != F.struct(
        *_SONG_KEY_COLUMNS
    )
    within_max_pause = F.col("next.played_at") <= F.col("played_at") + seconds(
        max_pause
    )
    transition_counts = (
        _with_next_play(events, max(max_pause, _TIME_BUCKET_MS // 1_000))
        .filter(is_different_song & within_max_pause)
        .groupBy(*_SONG_KEY_COLUMNS, *next_song_cols)
        .agg(
            F.count("*").alias("transitions"),
            F.count_distinct("username").alias("listeners"),
        )
    )
    transition_counts = materialize(transition_counts, "transitions")
    totals = transition_counts.groupBy(*_SONG_KEY_COLUMNS).agg(
        F.sum("transitions").alias("total")
    )
    top_transitions = top_k_per_group(
        transition_counts,
        _SONG_KEY_COLUMNS,
        [F.desc("transitions"), "next_artist", "next_track"],
        k,
    )
    share = (F.col("transitions") / F.col("total")).alias("share")
    return top_transitions.join(totals, _SONG_KEY_COLUMNS).select(
        *_SONG_KEY_COLUMNS,
        "rank",
        *transition_counts.drop(*_SONG_KEY_COLUMNS).columns,
        share,
    )


def _with_next_play(events: DataFrame, bucket_seconds: int) -> DataFrame:
    """Deduplicate song plays and add the user's ``next`` play from the same or following bucket."""
    song_plays = _get_timestamped_events(events).filter(
        (F.col("artist") != "") & (F.col("track") != "")
    )
    deduplicated = song_plays.groupBy("username", "played_at", *_SONG_KEY_COLUMNS).agg(
        F.min("seq").alias("seq")
    )
    bucketed = materialize(deduplicated, "distinct_plays").select(
        "username",
        time_bucket(F.col("played_at"), bucket_seconds).alias("slot"),
        F.struct("played_at", "seq", *_SONG_KEY_COLUMNS).alias("play"),
    )
    # Copy each bucket's first play to the previous bucket, where it sorts last and has no successor.
    boundary_plays = bucketed.groupBy("username", F.col("slot") - 1).agg(F.min("play"))
    play_window = Window.partitionBy("username", "slot").orderBy("play")
    next_play = F.lead("play").over(play_window).alias("next")
    return bucketed.union(boundary_plays).select("username", "play.*", next_play)
