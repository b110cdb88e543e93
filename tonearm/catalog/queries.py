"""Catalog queries that read the service's tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tonearm.catalog import cleaning, duplicates, reports, statistics
from tonearm.sources.tables import read_catalog, read_table, read_tables


def _load_genre_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.genre_stats(*read_tables(spark, data_dir, "tracks", "genres"))


def top_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most popular titles with their maximum energy and danceability."""
    return reports.top_tracks(read_table(spark, data_dir, "tracks"))


def genre_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all genres by average energy."""
    return reports.genre_energy(_load_genre_stats(spark, data_dir))


def genre_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average popularity, energy and danceability of the 15 most popular genres."""
    return reports.genre_profile(_load_genre_stats(spark, data_dir))


def genre_track_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 genres by track count."""
    return reports.genre_track_counts(_load_genre_stats(spark, data_dir))


def explicit_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the track count, average popularity and average energy by explicit flag."""
    return reports.explicit_stats(read_table(spark, data_dir, "tracks"))


def fastest_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 genres by average tempo."""
    return reports.fastest_genres(_load_genre_stats(spark, data_dir))


def danceable_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 genres by average danceability."""
    return reports.danceable_genres(_load_genre_stats(spark, data_dir))


def loudest_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 genres by average loudness."""
    return reports.loudest_genres(_load_genre_stats(spark, data_dir))


def duration_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tracks by duration bucket: under three minutes, three to five, or longer."""
    return reports.duration_buckets(read_table(spark, data_dir, "tracks"))


def acoustic_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 genres by average acousticness, with their average energy."""
    return reports.acoustic_genres(_load_genre_stats(spark, data_dir))


def catalog_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tracks, artists and genres in the catalog."""
    return reports.compute_catalog_totals(
        *read_tables(spark, data_dir, "tracks", "artists", "genres")
    )


def catalog_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-column data quality counts for reviewing a delivery before loading it."""
    return cleaning.audit_delivery(read_table(spark, data_dir, "raw_catalog"))


def genre_acoustic_energy_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation between acousticness and energy for each genre."""
    return statistics.compute_acoustic_energy_correlation(
        *read_tables(spark, data_dir, "tracks", "genres")
    )


def genre_feature_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate 10th, 50th and 90th percentiles of seven features for each genre."""
    return statistics.estimate_feature_quantiles(
        *read_tables(spark, data_dir, "tracks", "genres")
    )


def recording_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group duplicate recordings and flag the canonical row in each group."""
    return duplicates.find_duplicate_groups(
        *read_tables(spark, data_dir, "tracks", "track_artists")
    )
