"""Standalone listening summaries, each of which reads only the columns it needs.

Rankings compare raw milliseconds and round afterwards. To compute all summaries in a single pass
over the events, use `tonearm.listening.report`.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tonearm.functions.numbers import hours
from tonearm.functions.text import truncate_text
from tonearm.listening.plays import (
    LABEL_SEPARATOR,
    is_music,
    get_music_plays,
    get_timestamped_plays,
    track_label,
)
from tonearm.operators.ranking import top_k
from tonearm.schemas import ARTIST_FIELD, TRACK_FIELD

TOP_ARTISTS_LIMIT = 10
TOP_TRACKS_LIMIT = 10
TOP_PLATFORMS_LIMIT = 8

_CHART_LABEL_LENGTH = 30


def _play_time_ms() -> Column:
    """Cast ``ms_played`` to decimal, because uploaded values could overflow a bigint sum."""
    return F.col("ms_played").cast("decimal(28, 0)")


def _top_k_by_play_time(plays: DataFrame, group_col: str, k: int) -> DataFrame:
    play_times = plays.groupBy(group_col).agg(F.sum(_play_time_ms()).alias("ms"))
    ranked = top_k(play_times, [F.desc("ms"), group_col], k)
    return ranked.select("rank", group_col, hours(F.col("ms")).alias("hours"))


def _top_k_by_count(
    plays: DataFrame, group_col: str, count_col: str, k: int
) -> DataFrame:
    return top_k(
        plays.groupBy(group_col).agg(F.count("*").alias(count_col)),
        [F.desc(count_col), group_col],
        k,
    )


def totals(events: DataFrame) -> DataFrame:
    """Return the count of all events and the total hours of music played."""
    music_ms = F.zeroifnull(F.sum(F.when(is_music(), _play_time_ms())))
    return events.select(
        F.count("*").alias("total_events"), hours(music_ms).alias("total_hours")
    )


def top_artists(events: DataFrame, k: int = TOP_ARTISTS_LIMIT) -> DataFrame:
    """Return the top ``k`` artists by listening time, including skipped plays."""
    return _top_k_by_play_time(
        get_music_plays(events).filter(F.col(ARTIST_FIELD) != ""), "artist", k
    )


def top_tracks(events: DataFrame, k: int = TOP_TRACKS_LIMIT) -> DataFrame:
    """Return the top ``k`` tracks by listening time, each with a truncated title for charts."""
    track_plays = get_music_plays(events).filter(
        (F.col(ARTIST_FIELD) != "") & (F.col(TRACK_FIELD) != "")
    )
    ranked = _top_k_by_play_time(
        track_plays.withColumn("track_label", track_label()), "track_label", k
    )
    title = truncate_text(
        F.substring_index("track_label", LABEL_SEPARATOR, 1), _CHART_LABEL_LENGTH
    )
    return ranked.select("rank", "track_label", title.alias("short_label"), "hours")


def hours_by_year(events: DataFrame) -> DataFrame:
    """Return the hours of music per year, oldest first. Years without plays are omitted."""
    plays_by_year = get_timestamped_plays(events).groupBy("play_year")
    return plays_by_year.agg(hours(F.sum(_play_time_ms())).alias("hours")).orderBy(
        "play_year"
    )


def count_plays_by_hour(events: DataFrame) -> DataFrame:
    """Count music plays for all 24 hours of the day, with ``intensity`` relative to the peak."""
    hourly_counts = get_timestamped_plays(events).groupBy("play_hour").count()
    all_hours = events.sparkSession.range(24, numPartitions=1)
    play_count = F.zeroifnull("count")
    peak_count = F.max("count").over(Window.partitionBy())
    return all_hours.join(
        hourly_counts, F.col("id") == F.col("play_hour"), "left"
    ).select(
        F.col("id").cast("int").alias("play_hour"),
        F.format_string("%d:00", "id").alias("label"),
        play_count.alias("plays"),
        F.zeroifnull(play_count / peak_count).alias("intensity"),
    )


def top_platforms(events: DataFrame, k: int = TOP_PLATFORMS_LIMIT) -> DataFrame:
    """Return the top ``k`` platforms by number of music plays."""
    return _top_k_by_count(get_music_plays(events), "platform", "plays", k)


def most_skipped(events: DataFrame, k: int = TOP_ARTISTS_LIMIT) -> DataFrame:
    """Return the top ``k`` artists by skip count. Artists with no skips are omitted."""
    skips = get_music_plays(
        events.filter(F.col("skipped") & (F.col(ARTIST_FIELD) != ""))
    )
    return _top_k_by_count(skips, "artist", "skips", k)
