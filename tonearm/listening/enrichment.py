"""Enrich play events with catalog data.

A recording may be listed once per genre, so the catalog is first reduced to one row per external
``track_id``. This prevents join fan-out from duplicating plays.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tonearm.catalog.views import join_track_credits, deduplicate_recordings, with_genre
from tonearm.functions.numbers import MS_PER_HOUR, clamp, hours
from tonearm.functions.text import name_key, non_empty, strip
from tonearm.listening.plays import get_music_plays, get_timestamped_plays
from tonearm.operators.skew import lookup_join, salted_lookup
from tonearm.schemas import AUDIO_FEATURES
from tonearm.session import run_in_parallel
from tonearm.sources.tables import Catalog
from tonearm.workspace import materialize

_NAME_JOIN_KEYS = ["artist_key", "title_key"]


def match_catalog(events: DataFrame, catalog: Catalog, *keep_cols: str) -> DataFrame:
    """Match each music play to a catalog row, retaining ``seq`` and ``keep_cols``.

    ``match_kind`` is ``id`` for a match on external ID, ``name`` for a fallback match on artist and
    title, or ``none``. ``candidates`` counts the rows matched that way, and ``catalog_id`` is their
    lowest ID. Names are normalised only for plays without an ID match.
    """
    id_index, name_index = run_in_parallel(
        events.sparkSession,
        partial(_build_id_index, catalog),
        partial(_build_name_index, catalog),
    )
    id_joined = salted_lookup(
        get_music_plays(events), id_index, "track_id", "left", spread_by="seq"
    )
    output_cols = ["seq", *keep_cols, "match_kind", "catalog_id", "candidates"]
    is_unmatched = F.col("catalog_id").isNull()
    keyed = _with_name_keys(
        id_joined, *(F.when(is_unmatched, F.col(c)) for c in ("artist", "track"))
    )
    keyed = materialize(keyed.select(*output_cols, *_NAME_JOIN_KEYS), "looked_up")

    unmatched = keyed.filter(is_unmatched).select("seq", *keep_cols, *_NAME_JOIN_KEYS)
    name_joined = salted_lookup(
        unmatched, name_index, _NAME_JOIN_KEYS, "left", spread_by="seq"
    )
    combined = (
        keyed.filter(~is_unmatched)
        .select(output_cols)
        .union(name_joined.select(output_cols))
    )
    return combined.fillna({"match_kind": "none", "candidates": 0})


def _with_name_keys(
    df: DataFrame, artist: Column | str, title: Column | str
) -> DataFrame:
    keys = (name_key(strip(artist)), name_key(strip(title)))
    return df.withColumns(dict(zip(_NAME_JOIN_KEYS, keys)))


def _build_id_index(catalog: Catalog) -> DataFrame:
    return _build_index(
        catalog.tracks.filter(F.col("track_id") != ""), ["track_id"], "id"
    )


def _build_name_index(catalog: Catalog) -> DataFrame:
    has_names = (strip("artist_name") != "") & (strip("track_name") != "")
    keyed = _with_name_keys(
        join_track_credits(catalog).filter(has_names), "artist_name", "track_name"
    )
    return _build_index(
        keyed.select("id", *_NAME_JOIN_KEYS).distinct(), _NAME_JOIN_KEYS, "name"
    )


def _build_index(tracks: DataFrame, join_keys: list[str], match_kind: str) -> DataFrame:
    index = tracks.groupBy(*join_keys).agg(
        F.lit(match_kind).alias("match_kind"),
        F.min("id").alias("catalog_id"),
        F.count("*").alias("candidates"),
    )
    return materialize(index, f"by_{match_kind}")


def find_unmatched_tracks(events: DataFrame, catalog: Catalog) -> DataFrame:
    """Return plays, listeners and hours for each track that `match_catalog` can't match."""
    return (
        match_catalog(events, catalog, "artist", "track", "username", "ms_played")
        .filter(F.col("match_kind") == "none")
        .groupBy("artist", "track")
        .agg(
            F.count("*").alias("plays"),
            F.count_distinct(non_empty("username")).alias("listeners"),
            hours(F.sum(F.col("ms_played").cast("decimal(28, 0)"))).alias("hours"),
        )
    )


def compute_genre_time_by_year(
    events: DataFrame, tracks: DataFrame, genres: DataFrame
) -> DataFrame:
    """Compute plays, hours and share of listening time per genre and year.

    A play's time is split equally among its recording's genres, so a year's shares add up to 1.
    Plays without a genre are grouped under a null genre.
    """
    # collect_set is safe here: each set is bounded by the number of genres.
    recording_genres = (
        with_genre(tracks.filter(F.col("track_id") != ""), genres)
        .groupBy("track_id")
        .agg(F.collect_set("genre_name").alias("genres"))
    )
    yearly_totals = (
        get_timestamped_plays(events)
        .groupBy("play_year", "track_id")
        .agg(
            F.count("*").alias("plays"),
            F.sum(F.greatest("ms_played", F.lit(0))).alias("ms"),
        )
    )
    ms_per_genre = F.col("ms") / F.coalesce(F.array_size("genres"), F.lit(1))
    year_hours = F.sum("hours").over(Window.partitionBy("play_year"))
    return (
        yearly_totals.join(recording_genres, "track_id", "left")
        .withColumn("genre_name", F.explode_outer("genres"))
        .groupBy("play_year", "genre_name")
        .agg(
            F.sum("plays").alias("plays"),
            (F.sum(ms_per_genre) / MS_PER_HOUR).alias("hours"),
        )
        .withColumn("share", F.try_divide("hours", year_hours))
    )


def genre_days(timestamped_plays: DataFrame, recording_genres: DataFrame) -> DataFrame:
    """Aggregate `get_timestamped_plays` output by day and genre.

    ``recording_genres`` maps ``track_id`` to ``genre_name``.
    """
    measures = ("plays", "skips", "ms_played")
    daily_totals = (
        timestamped_plays.groupBy(
            F.col("played_at").cast("date").alias("play_date"), "track_id"
        )
        .agg(F.count("*"), F.count_if("skipped"), F.sum("ms_played"))
        .toDF("play_date", "track_id", *measures)
    )
    return (
        lookup_join(daily_totals, recording_genres, "track_id", "left")
        .groupBy("play_date", "genre_name")
        .agg(*(F.sum(name).alias(name) for name in measures))
    )


def build_taste_profiles(events: DataFrame, tracks: DataFrame) -> DataFrame:
    """Compute each listener's mean audio features, weighted by play time."""
    listener_track_totals = (
        events.filter((F.col("username") != "") & (F.col("ms_played") > 0))
        .groupBy("username", "track_id")
        .agg(F.count("*").alias("plays"), F.sum("ms_played").alias("ms"))
    )
    weighted_means = (
        (
            F.sum(F.col(name).cast("double") * F.col("ms"))
            / F.sum(F.when(F.col(name).isNotNull(), F.col("ms")))
        ).alias(name)
        for name in AUDIO_FEATURES
    )
    return (
        lookup_join(listener_track_totals, deduplicate_recordings(tracks), "track_id")
        .groupBy("username")
        .agg(
            F.sum("plays").alias("matched_plays"),
            F.sum("ms").alias("matched_ms"),
            *weighted_means,
        )
    )


def compute_completion_rates(events: DataFrame, tracks: DataFrame) -> DataFrame:
    """Compute the skip rate and average completion rate of each played recording."""
    valid_duration = F.when(F.col("duration_ms") > 0, F.col("duration_ms"))
    completion = clamp(F.zeroifnull("ms_played") / valid_duration, 0.0, 1.0)
    recordings = deduplicate_recordings(tracks).select(
        "track_id", "track_name", "duration_ms"
    )
    return (
        salted_lookup(
            events.filter(F.col("track_id") != ""),
            recordings,
            "track_id",
            spread_by="seq",
        )
        .groupBy("track_id", "track_name", "duration_ms")
        .agg(
            F.count("*").alias("plays"),
            F.count_if("skipped").alias("skips"),
            (F.count_if("skipped") / F.count("*")).alias("skip_rate"),
            F.avg(completion).alias("avg_completion"),
        )
    )
