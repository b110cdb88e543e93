"""Traffic queries that read the service's tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tonearm.sources.tables import read_table, read_tables
from tonearm.traffic import access_log, crawlers, usage


def access_log_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each access log line into fields, flagging lines that fail to parse."""
    return access_log.parse_lines(read_table(spark, data_dir, "access_log"))


def route_daily_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests, visitors and errors per route and day."""
    return access_log.aggregate_route_traffic(access_log_parse(spark, data_dir))


def human_daily_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily traffic per route, excluding crawlers and unparsed lines."""
    return access_log.aggregate_route_traffic(
        crawlers.exclude_crawlers(access_log_parse(spark, data_dir))
    )


def log_search_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """URL-decode and count the search terms in the access log."""
    return access_log.aggregate_search_terms(read_table(spark, data_dir, "access_log"))


def log_ingest_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ingestion lag and archive partition placement of log lines per request date."""
    return access_log.compute_ingest_lag(access_log_parse(spark, data_dir))


def rolling_visitors_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct visitors per day and over a trailing seven-day window."""
    return access_log.estimate_rolling_visitors(access_log_parse(spark, data_dir))


def crawler_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client IP with a suspected-crawler flag and the reasons for it."""
    return crawlers.flag_crawlers(access_log_parse(spark, data_dir))


def search_to_view_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each search with its first artist view within ten minutes, if any, and the delay."""
    return usage.compute_search_conversions(
        *read_tables(spark, data_dir, "app_requests", "artists")
    )
