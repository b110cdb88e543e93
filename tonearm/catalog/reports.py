"""The ten catalog reports and the home page metrics.

Averages ignore nulls. Genre rankings sort on the rounded average they display and break ties by
name. Seven reports select from `genre_stats`; Spark prunes the columns they don't use.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonearm.catalog.views import with_genre
from tonearm.functions.display import format_fixed_point
from tonearm.functions.numbers import rounded_mean
from tonearm.operators.ranking import top_k, with_rank

# Decimal places to which each average is reported.
_DECIMAL_PLACES = {
    "popularity": 1,
    "tempo": 1,
    "loudness": 2,
    "energy": 3,
    "danceability": 3,
    "acousticness": 3,
}

# Inclusive lower bounds of the medium and long duration buckets.
_MEDIUM_DURATION_MIN_MS = 180_000
_LONG_DURATION_MIN_MS = 300_000


def _count_and_average(
    tracks: DataFrame, group_col: str, columns: list[str]
) -> DataFrame:
    avg_exprs = (
        rounded_mean(name, _DECIMAL_PLACES[name]).alias(f"avg_{name}")
        for name in columns
    )
    return tracks.groupBy(group_col).agg(F.count("*").alias("track_count"), *avg_exprs)


def genre_stats(tracks: DataFrame, genres: DataFrame) -> DataFrame:
    """Return ``track_count`` and six rounded averages for each genre that has tracks."""
    return _count_and_average(
        with_genre(tracks, genres), "genre_name", list(_DECIMAL_PLACES)
    )


def _rank_genres(stats: DataFrame, measures: list[str], k: int | None) -> DataFrame:
    selected = stats.select("genre_name", *measures)
    order_by = [F.desc(measures[0]), "genre_name"]
    if k is None:
        return with_rank(selected, order_by).select("rank", *selected.columns)
    return top_k(selected, order_by, k)


def genre_energy(stats: DataFrame) -> DataFrame:
    """Rank all genres by average energy."""
    return _rank_genres(stats, ["avg_energy"], None)


def genre_profile(stats: DataFrame, k: int = 15) -> DataFrame:
    """Return the top ``k`` genres by average popularity, with their energy and danceability."""
    return _rank_genres(stats, ["avg_popularity", "avg_energy", "avg_danceability"], k)


def genre_track_counts(stats: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` genres by track count."""
    return _rank_genres(stats, ["track_count"], k)


def fastest_genres(stats: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` genres by average tempo."""
    return _rank_genres(stats, ["avg_tempo"], k)


def danceable_genres(stats: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` genres by average danceability."""
    return _rank_genres(stats, ["avg_danceability"], k)


def loudest_genres(stats: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` genres by loudness, using the arithmetic mean of the decibel values."""
    return _rank_genres(stats, ["avg_loudness"], k)


def acoustic_genres(stats: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` genres by average acousticness, with their average energy."""
    return _rank_genres(stats, ["avg_acousticness", "avg_energy"], k)


def top_tracks(tracks: DataFrame, k: int = 20) -> DataFrame:
    """Return the ``k`` most popular titles, taking each column's maximum per title independently."""
    max_exprs = (
        F.max(name).alias(name) for name in ("popularity", "energy", "danceability")
    )
    titles = tracks.groupBy("track_name").agg(*max_exprs)
    return top_k(titles, [F.desc("popularity"), F.asc_nulls_last("track_name")], k)


def explicit_stats(tracks: DataFrame) -> DataFrame:
    """Return track count and average popularity and energy by ``explicit`` (true, false or null)."""
    return _count_and_average(tracks, "explicit", ["popularity", "energy"])


def duration_buckets(tracks: DataFrame) -> DataFrame:
    """Count short, medium and long tracks. A null duration counts as long."""
    bucket = (
        F.when(F.col("duration_ms") < _MEDIUM_DURATION_MIN_MS, "short (<3min)")
        .when(F.col("duration_ms") < _LONG_DURATION_MIN_MS, "medium (3-5min)")
        .otherwise("long (>5min)")
    )
    return tracks.groupBy(bucket.alias("duration_bucket")).agg(
        F.count("*").alias("track_count")
    )


def format_top_tracks(top_tracks_df: DataFrame) -> DataFrame:
    """Format `top_tracks` for the home page, with null numbers as 0 and features as strings."""
    return top_tracks_df.select(
        "rank",
        "track_name",
        F.zeroifnull("popularity").alias("popularity"),
        format_fixed_point(F.zeroifnull("energy"), 2).alias("energy_text"),
        format_fixed_point(F.zeroifnull("danceability"), 2).alias("danceability_text"),
    )


def compute_catalog_totals(
    tracks: DataFrame, artists: DataFrame, genres: DataFrame
) -> DataFrame:
    """Return a single row with the track, artist and genre counts."""
    return tracks.select(F.count("*").alias("track_count")).withColumns(
        {
            "artist_count": artists.select(F.count("*")).scalar(),
            "genre_count": genres.select(F.count("*")).scalar(),
        }
    )
