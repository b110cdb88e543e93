"""Artist collaboration graph, where edges connect artists credited on the same track."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonearm.catalog.views import join_track_credits, popularity_sort_key
from tonearm.functions.text import non_empty
from tonearm.operators.communities import communities
from tonearm.operators.components import connected_components
from tonearm.operators.pagerank import pagerank
from tonearm.operators.pairs import join_in_chunks, neighbour_counts, shared_groups
from tonearm.operators.skew import salted_lookup
from tonearm.sources.tables import Catalog
from tonearm.workspace import materialize

_SHARED_TRACK_COLUMNS = ("id", "track_id", "track_name", "popularity")


def _get_track_memberships(catalog: Catalog) -> DataFrame:
    return join_track_credits(catalog).select("id", "artist_id").toDF("group", "node")


def _nodes(catalog: Catalog) -> DataFrame:
    return catalog.artists.withColumnRenamed("artist_id", "node")


def _add_group_stats(artists: DataFrame, label_col: str) -> DataFrame:
    """Add each group's min artist id (``smallest``) and size (``members``).

    Artists with a null label form singleton groups.
    """
    labelled = materialize(
        artists.withColumn(label_col, F.coalesce(label_col, "node")), "labelled"
    )
    group_stats = labelled.groupBy(label_col).agg(
        F.min("node").alias("smallest"), F.count("*").alias("members")
    )
    return salted_lookup(labelled, group_stats, label_col, spread_by="node")


def collaborations(catalog: Catalog) -> DataFrame:
    """Return collaborating artist pairs with shared track counts and their most popular track."""
    shared_memberships = shared_groups(_get_track_memberships(catalog)).select(
        "group", "node"
    )
    tracks = catalog.tracks.select(F.col("id").alias("group"), *_SHARED_TRACK_COLUMNS)
    credits = salted_lookup(shared_memberships, tracks, "group", spread_by="node")
    pairs = (
        join_in_chunks(credits, shared_memberships.withColumnRenamed("node", "other"))
        .filter(F.col("node") < F.col("other"))
        .groupBy(
            F.col("node").alias("artist_id"), F.col("other").alias("other_artist_id")
        )
        .agg(
            F.count("*").alias("shared_rows"),
            F.count_distinct(non_empty("track_id")).alias("shared_recordings"),
            F.min_by("track_name", popularity_sort_key()).alias("top_track"),
        )
    )
    other_artists = catalog.artists.toDF("other_artist_id", "other_artist_name")
    pairs = materialize(pairs, "collaborations")
    enriched = salted_lookup(
        pairs, catalog.artists, "artist_id", spread_by="other_artist_id"
    )
    enriched = salted_lookup(
        enriched, other_artists, "other_artist_id", spread_by="artist_id", census=pairs
    )
    return enriched.select(
        "artist_id",
        "other_artist_id",
        "artist_name",
        "other_artist_name",
        "shared_rows",
        "shared_recordings",
        "top_track",
    )


def components(catalog: Catalog) -> DataFrame:
    """Return each artist's connected component, its size and the artist's collaborator count."""
    shared_memberships = shared_groups(_get_track_memberships(catalog))
    roots = connected_components(
        shared_memberships.select("node", F.col("first").alias("other"))
    )
    artist_components = _add_group_stats(
        _nodes(catalog).join(roots, "node", "left"), "root"
    )
    return artist_components.join(
        neighbour_counts(shared_memberships), "node", "left"
    ).select(
        F.col("node").alias("artist_id"),
        F.col("smallest").alias("component_id"),
        F.col("members").alias("component_size"),
        F.zeroifnull("neighbours").alias("collaborators"),
    )


def compute_artist_pagerank(catalog: Catalog) -> DataFrame:
    """Compute each artist's PageRank, with edges weighted by the number of shared tracks."""
    return pagerank(_nodes(catalog), _get_track_memberships(catalog)).withColumnRenamed(
        "node", "artist_id"
    )


def detect_communities(catalog: Catalog) -> DataFrame:
    """Assign each artist to a community (scene) whose members mostly collaborate with each other.

    ``scene_id`` is the community's smallest artist id. ``inside_share`` is the fraction of the
    artist's collaborations within the community. Artists with no collaborations have a null
    ``inside_share`` and form singleton communities.
    """
    assignments = _nodes(catalog).join(
        communities(_get_track_memberships(catalog)), "node", "left"
    )
    return _add_group_stats(assignments, "community").select(
        F.col("node").alias("artist_id"),
        "artist_name",
        F.col("smallest").alias("scene_id"),
        F.col("members").alias("scene_size"),
        "inside_share",
    )
