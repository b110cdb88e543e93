"""Listening queries over the service's tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tonearm.listening import (
    audiences,
    enrichment,
    history,
    listeners,
    plays,
    sequences,
    summaries,
)
from tonearm.sources.tables import read_catalog, read_table, read_tables


def plays_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return music plays with defaults filled in and timestamps parsed."""
    return plays.clean_plays(read_table(spark, data_dir, "plays"))


def play_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listening history of all users, formatted as feed rows."""
    return plays.feed(read_table(spark, data_dir, "plays"), "seq", "username")


def listening_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total event count and total hours of music played."""
    return summaries.totals(read_table(spark, data_dir, "plays"))


def top_listened_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten artists by play time."""
    return summaries.top_artists(read_table(spark, data_dir, "plays"))


def top_listened_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten tracks by play time."""
    return summaries.top_tracks(read_table(spark, data_dir, "plays"))


def hours_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hours of music played per year."""
    return summaries.hours_by_year(read_table(spark, data_dir, "plays"))


def plays_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return music play counts by hour of day."""
    return summaries.count_plays_by_hour(read_table(spark, data_dir, "plays"))


def top_platforms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top eight platforms by music play count."""
    return summaries.top_platforms(read_table(spark, data_dir, "plays"))


def most_skipped_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten artists by skip count."""
    return summaries.most_skipped(read_table(spark, data_dir, "plays"))


def listener_year_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a year-in-review summary per listener and year."""
    return listeners.build_year_reviews(read_table(spark, data_dir, "plays"))


def listening_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listening sessions, using a 30-minute inactivity gap."""
    return listeners.sessions(read_table(spark, data_dir, "plays"))


def listener_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly retention for each monthly cohort of new listeners."""
    return listeners.compute_cohort_retention(read_table(spark, data_dir, "plays"))


def artist_monthly_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten artists per month, with their previous rank and months on the chart."""
    return audiences.build_monthly_chart(read_table(spark, data_dir, "plays"))


def artist_co_listening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each artist's ten most similar artists by audience overlap."""
    return audiences.compute_audience_similarity(read_table(spark, data_dir, "plays"))


def artist_reach_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each artist's approximate distinct listener count, per year and overall."""
    return audiences.estimate_reach(read_table(spark, data_dir, "plays"))


def heavy_tracks_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return heavy hitters: tracks that account for at least 1 in 500 plays."""
    return audiences.find_heavy_hitter_tracks(read_table(spark, data_dir, "plays"))


def plays_catalog_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matching catalog row and match kind for each music play."""
    events = read_table(spark, data_dir, "plays")
    return enrichment.match_catalog(events, read_catalog(spark, data_dir))


def catalog_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return played tracks missing from the catalog, to guide licensing and metadata fixes."""
    events = read_table(spark, data_dir, "plays")
    return enrichment.find_unmatched_tracks(events, read_catalog(spark, data_dir))


def genre_listening_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each genre's share of listening time per year."""
    return enrichment.compute_genre_time_by_year(
        *read_tables(spark, data_dir, "plays", "tracks", "genres")
    )


def listener_taste_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listener's mean audio features, weighted by play time."""
    return enrichment.build_taste_profiles(
        *read_tables(spark, data_dir, "plays", "tracks")
    )


def track_completion_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the skip rate and average completion rate of each played recording."""
    return enrichment.compute_completion_rates(
        *read_tables(spark, data_dir, "plays", "tracks")
    )


def repeated_history_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag history files that duplicate an earlier upload and would be double-counted."""
    return history.find_duplicate_uploads(read_table(spark, data_dir, "history_files"))


def concurrent_listening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's active time (overlaps merged) and concurrent multi-platform time."""
    return sequences.compute_concurrency(read_table(spark, data_dir, "plays"))


def next_track_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent next tracks for each track, for use in autoplay."""
    return sequences.compute_track_transitions(read_table(spark, data_dir, "plays"))
