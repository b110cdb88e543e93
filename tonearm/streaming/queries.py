"""Query wrappers that run each streaming job to completion, writing to a temporary directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonearm.sources.log_archive import LogArchive
from tonearm.sources.tables import read_table, read_tables, stream_table
from tonearm.sources.topics import FolderTopic
from tonearm.streaming import logs, plays, requests
from tonearm.workspace import new_temp_path


def listening_report_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the eight listening results incrementally from play messages."""
    out = new_temp_path(spark, "listening")
    plays.follow_listening(
        stream_table(spark, data_dir, "play_messages"), out
    ).awaitTermination()
    return plays.read_listening_results(spark, out)


def play_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated play events."""
    out = new_temp_path(spark, "distinct_plays")
    plays.follow_distinct_plays(
        stream_table(spark, data_dir, "plays"), out
    ).awaitTermination()
    return plays.distinct_plays(spark, out)


def genre_daily_listening_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return plays, skips and listening time per genre and day."""
    out = new_temp_path(spark, "genre_days")
    tracks, genres = read_tables(spark, data_dir, "tracks", "genres")
    play_stream = stream_table(spark, data_dir, "plays")
    plays.follow_genre_days(play_stream, tracks, genres, out).awaitTermination()
    return plays.read_daily_genre_listening(spark, out)


def usage_event_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish search and artist view events to a topic and read them back."""
    out = new_temp_path(spark, "usage")
    topic = FolderTopic(f"{out}/topic")
    artists = read_table(spark, data_dir, "artists")
    request_stream = stream_table(spark, data_dir, "app_requests")
    requests.publish_usage(request_stream, artists, topic, out).awaitTermination()
    return requests.read_usage_events(spark, topic)


def visitor_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize requests with a 30-minute inactivity gap."""
    out = new_temp_path(spark, "sessions")
    requests.follow_sessions(
        stream_table(spark, data_dir, "app_requests"), out
    ).awaitTermination()
    return requests.read_visitor_sessions(spark, out)


def trending_artists_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most viewed artist pages per 24-hour sliding window."""
    out = new_temp_path(spark, "trending")
    artists = read_table(spark, data_dir, "artists")
    request_stream = stream_table(spark, data_dir, "app_requests")
    requests.follow_trending(request_stream, artists, out).awaitTermination()
    return requests.read_trending_artists(spark, out)


def log_archive_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the access log to a date-partitioned archive and read it back."""
    out = new_temp_path(spark, "archiver")
    archive = LogArchive(spark, f"{out}/archive")
    log_stream = stream_table(spark, data_dir, "access_log")
    logs.archive_lines(log_stream, archive, out, interval=None).awaitTermination()
    return archive.lines().withColumn("log_date", F.col("log_date").cast("date"))


def error_rate_windows_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the server error rate and alert flag per 10-minute window."""
    out = new_temp_path(spark, "error_rates")
    logs.follow_error_rates(
        stream_table(spark, data_dir, "access_log"), out
    ).awaitTermination()
    return logs.error_rates(spark, out)
