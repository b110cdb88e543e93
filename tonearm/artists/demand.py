"""Per-artist catalog coverage and demand metrics from page views and plays."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonearm.catalog.names import build_name_index
from tonearm.functions.text import name_key, non_empty
from tonearm.schemas import ARTIST_FIELD
from tonearm.sources.tables import Catalog
from tonearm.traffic.usage import filter_artist_page_requests


def compute_artist_demand(
    catalog: Catalog, requests: DataFrame, plays: DataFrame
) -> DataFrame:
    """Compute per-artist track count, max popularity, page views, plays, listeners and play time.

    Each source is pre-aggregated to one row per join key, so popular artists do not skew the
    joins that combine them.
    """
    catalog_stats = (
        catalog.track_artists.withColumnRenamed("track_id", "id")
        .join(catalog.tracks, "id")
        .groupBy("artist_id")
        .agg(
            F.count("*").alias("catalog_rows"),
            F.max("popularity").alias("max_popularity"),
        )
    )
    view_counts = (
        filter_artist_page_requests(requests)
        .filter(F.col("term") != "")
        .select(name_key("term").alias("name_key"))
        .groupBy("name_key")
        .agg(F.count("*").alias("page_views"))
    )
    play_stats = (
        plays.filter(F.col(ARTIST_FIELD) != "")
        .select(name_key(ARTIST_FIELD).alias("name_key"), "username", "ms_played")
        .groupBy("name_key")
        .agg(
            F.count("*").alias("plays"),
            F.count_distinct(non_empty("username")).alias("listeners"),
            F.sum("ms_played").alias("ms_played"),
        )
    )
    demand = (
        build_name_index(catalog.artists, "artist")
        .join(view_counts, "name_key", "left")
        .join(play_stats, "name_key", "left")
        .drop("name_key")
    )
    metrics = catalog.artists.join(catalog_stats, "artist_id", "left").join(
        demand, "artist_id", "left"
    )
    return metrics.fillna(
        0, ["catalog_rows", "page_views", "plays", "listeners", "ms_played"]
    )
