"""Row-level transformations of play events, for both batch and streaming DataFrames.

Names are compared exactly, without trimming. Events are not deduplicated.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonearm.functions.text import non_empty
from tonearm.functions.times import clock_time
from tonearm.operators.columns import with_computed
from tonearm.schemas import ARTIST_FIELD, TRACK_FIELD

LABEL_SEPARATOR = " — "


def is_music() -> Column:
    """Return true for events with an artist or a track. Podcast episodes have neither."""
    return (F.col(ARTIST_FIELD) != "") | (F.col(TRACK_FIELD) != "")


def track_label() -> Column:
    """Return ``track — artist``, or null if either is null or empty."""
    return F.concat(
        non_empty(TRACK_FIELD), F.lit(LABEL_SEPARATOR), non_empty(ARTIST_FIELD)
    )


def with_defaults(events: DataFrame) -> DataFrame:
    """Add non-null ``artist`` and ``track``, and fill missing platform, play time and skip flag."""
    return events.withColumns(
        {
            "artist": F.coalesce(ARTIST_FIELD, F.lit("")),
            "track": F.coalesce(TRACK_FIELD, F.lit("")),
            "platform": F.coalesce(non_empty("platform"), F.lit("unknown")),
            "ms_played": F.zeroifnull("ms_played"),
            "skipped": F.coalesce("skipped", F.lit(False)),
        }
    )


def get_music_plays(events: DataFrame) -> DataFrame:
    """Filter to music events and apply `with_defaults`."""
    return with_defaults(events.filter(is_music()))


def with_play_time(events: DataFrame) -> DataFrame:
    """Add ``played_at``, ``play_year`` and ``play_hour``, all null if ``ts`` can't be parsed.

    Timestamps are in the listener's local time: the UTC offset is ignored, not applied.
    """
    timestamped = with_computed(events, "played_at", clock_time("ts"))
    return timestamped.withColumns(
        {"play_year": F.year("played_at"), "play_hour": F.hour("played_at")}
    )


def get_timestamped_plays(events: DataFrame) -> DataFrame:
    """Return the music plays that have a valid timestamp."""
    return with_play_time(get_music_plays(events)).filter(
        F.col("played_at").isNotNull()
    )


def clean_plays(events: DataFrame) -> DataFrame:
    """Return all music plays in the standard schema for downstream analysis."""
    return with_play_time(get_music_plays(events)).select(
        "seq",
        "username",
        "artist",
        "track",
        "platform",
        "ms_played",
        "skipped",
        "played_at",
        "play_year",
        "play_hour",
    )


def feed(events: DataFrame, *keep_cols: str) -> DataFrame:
    """Format all events, including non-music ones, as feed rows with ``keep_cols`` first."""
    title = F.coalesce(non_empty("track"), non_empty("episode_name"), F.lit("Unknown"))
    return with_defaults(events).select(
        *keep_cols,
        F.coalesce("ts", F.lit("")).alias("played"),
        title.alias("title"),
        "artist",
        F.expr("ms_played div 1000 + ms_played % 1000 div 500").alias("seconds"),
        "skipped",
    )
