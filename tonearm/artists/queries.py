"""Artist queries that read the service's tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tonearm.artists import demand, network, pages, search
from tonearm.sources.tables import read_catalog, read_table, read_tables


def artist_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 results for each distinct search query."""
    return search.batch_search_artists(
        *read_tables(spark, data_dir, "app_requests", "artists")
    )


def searches_without_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return zero-result search queries with their search and visitor counts."""
    return search.find_zero_result_searches(
        *read_tables(spark, data_dir, "app_requests", "artists")
    )


def missed_artist_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return "did you mean" suggestions for requested artist pages that don't exist."""
    return search.suggest_artist_names(
        *read_tables(spark, data_dir, "app_requests", "artists")
    )


def artist_page_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each requested page name to its artist and header card."""
    requests = read_table(spark, data_dir, "app_requests")
    return pages.lookup_requested_cards(requests, read_catalog(spark, data_dir))


def artist_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the header card of every artist in the catalog."""
    return pages.build_artist_cards(read_catalog(spark, data_dir))


def artist_discography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each artist's full track list, ranked by descending popularity."""
    return pages.build_discographies(read_catalog(spark, data_dir))


def artist_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each artist's average audio features and genres."""
    return pages.profiles(read_catalog(spark, data_dir))


def artist_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return seven rows per artist, one for each audio feature in the radar chart."""
    return pages.fingerprints(pages.profiles(read_catalog(spark, data_dir)))


def artist_top_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each artist's top 15 tracks for the popularity chart."""
    return pages.top_tracks(read_catalog(spark, data_dir))


def artist_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return catalog, page view and play metrics for each artist."""
    requests, plays = read_tables(spark, data_dir, "app_requests", "plays")
    return demand.compute_artist_demand(read_catalog(spark, data_dir), requests, plays)


def artist_collaborations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return collaborating artist pairs with their shared track count and top shared track."""
    return network.collaborations(read_catalog(spark, data_dir))


def artist_collab_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components of the collaboration graph."""
    return network.components(read_catalog(spark, data_dir))


def artist_collab_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each artist's PageRank in the collaboration graph."""
    return network.compute_artist_pagerank(read_catalog(spark, data_dir))


def artist_scenes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the communities detected in the collaboration graph."""
    return network.detect_communities(read_catalog(spark, data_dir))
