"""Model queries over a directory of the service's tables. Each retrains and scores every row."""

from pyspark.sql import DataFrame, SparkSession

from tonearm.models import churn, genres, popularity, recommendations, skips, sound
from tonearm.sources.tables import read_table, read_tables


def similar_tracks_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five approximate nearest neighbours of each recording by audio features."""
    return sound.similar_recordings(read_table(spark, data_dir, "tracks"))


def track_sound_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group tracks into eight clusters by audio features, without using genre labels."""
    return sound.sound_clusters(read_table(spark, data_dir, "tracks"))


def genre_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each track's genre from its sound features, including unlabelled tracks."""
    return genres.predict_genres(*read_tables(spark, data_dir, "tracks", "genres"))


def popularity_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each track's actual popularity and the value predicted from its genre and sound."""
    return popularity.predict_popularity(read_table(spark, data_dir, "tracks"))


def skip_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each music play's skip probability from features known when playback starts."""
    return skips.predict_skips(read_table(spark, data_dir, "plays"))


def artist_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten new artists per listener. Held-out pairs are reserved for evaluation."""
    pairs = recommendations.build_listening_pairs(read_table(spark, data_dir, "plays"))
    return recommendations.recommend(pairs.filter("NOT held_out"))


def listener_churn_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict, per listener and active month, the probability that three inactive months follow."""
    return churn.predict_churn(read_table(spark, data_dir, "plays"))
