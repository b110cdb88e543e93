"""Query wrappers for the batch jobs. Each reads a data directory and writes only to temp paths."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonearm import schemas
from tonearm.catalog import views
from tonearm.catalog.cleaning import clean_delivery
from tonearm.catalog.normalise import summarise_merge
from tonearm.plans import listening, reporting, requests, scratch
from tonearm.sources.catalog_store import CatalogStore
from tonearm.sources.tables import Catalog, read_catalog, read_table, read_tables
from tonearm.traffic.archive import explode_lines
from tonearm.workspace import new_temp_path


def _read_clean_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_delivery(read_table(spark, data_dir, "raw_catalog"))


def _flag_new_rows(store: CatalogStore, data_dir: str, table: str) -> DataFrame:
    keys = schemas.PRIMARY_KEYS[table]
    existing_df = read_table(store.spark, data_dir, table).select(
        *keys, F.lit(False).alias("is_new")
    )
    return store.table(table).join(existing_df, keys, "left").fillna({"is_new": True})


def warehouse_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the warehouse and return tracks with their genres from its external tables."""
    warehouse = scratch.create_temp_warehouse(spark)
    reporting.refresh_warehouse(read_catalog(spark, data_dir), warehouse)
    tracks_df = warehouse.table("tracks").select(*schemas.TRACKS.names)
    return views.with_genre(tracks_df, warehouse.table("genres"), "left")


def catalog_report_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ten catalog reports and return them unpivoted, one measure value per row."""
    tracks_df, genres_df = read_tables(spark, data_dir, "tracks", "genres")
    return reporting.unpivot_reports(
        reporting.run_reports(tracks_df, genres_df, new_temp_path(spark, "reports"))
    )


def home_page_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the home page data and return its top tracks table."""
    out = new_temp_path(spark, "home_page")
    return reporting.publish_home_page(read_catalog(spark, data_dir), out)["top_tracks"]


def play_topic_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored plays after a round trip through a topic."""
    return listening.replay_plays(
        read_table(spark, data_dir, "plays"), scratch.create_temp_topic(spark)
    )


def play_topic_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each play topic message into typed fields, or flag it as undecodable."""
    messages_df = read_table(spark, data_dir, "play_messages")
    return listening.decode_topic(messages_df, new_temp_path(spark, "decoded"))


def listening_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eight listening report sections for the whole play topic."""
    messages_df = read_table(spark, data_dir, "play_messages")
    return listening.export_listening_report(
        messages_df, new_temp_path(spark, "listening")
    )


def latest_play_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten of the play topic's most recent messages in human-readable form."""
    messages_df = read_table(spark, data_dir, "play_messages")
    return listening.export_latest_feed(messages_df, new_temp_path(spark, "feed"))


def request_warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requests table after an archive backfill and an incremental live log load."""
    out = new_temp_path(spark, "request_table")
    requests.load_requests(
        explode_lines(read_table(spark, data_dir, "log_files")), "archive", out
    )
    requests.load_requests(read_table(spark, data_dir, "access_log"), "live", out)
    return requests.read_requests(spark, out)
