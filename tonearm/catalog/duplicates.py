"""Detect duplicate recordings, such as re-releases and tracks listed under several genres."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tonearm.catalog.views import popularity_sort_key
from tonearm.functions.text import name_key, strip
from tonearm.operators.components import connected_components
from tonearm.operators.skew import salted_lookup
from tonearm.workspace import materialize


def find_duplicate_groups(
    tracks: DataFrame, track_artists: DataFrame, tolerance_ms: int = 2000
) -> DataFrame:
    """Group duplicate tracks, returning ``group_id``, ``group_size`` and ``is_best`` per track.

    Rows match on external id, or on artist and title with durations within ``tolerance_ms``. Each
    group is a connected component of the match graph, identified by its smallest id. ``is_best``
    flags its most popular row. Each row adds a bounded number of edges regardless of group size.
    """
    edges = _build_external_id_edges(tracks).union(
        _build_rerelease_edges(tracks, track_artists, tolerance_ms)
    )
    components = connected_components(edges).withColumnRenamed("node", "id")
    labeled_tracks = tracks.select("id", "popularity").join(components, "id", "left")
    labeled_tracks = materialize(
        labeled_tracks.withColumn("root", F.coalesce("root", "id")), "rooted"
    )
    groups = labeled_tracks.groupBy("root").agg(
        F.min("id").alias("group_id"),
        F.count("*").alias("group_size"),
        F.min(popularity_sort_key())["id"].alias("best_id"),
    )
    is_best = F.col("id") == F.col("best_id")
    return salted_lookup(labeled_tracks, groups, "root", spread_by="id").select(
        "id", "group_id", "group_size", is_best.alias("is_best")
    )


def _build_external_id_edges(tracks: DataFrame) -> DataFrame:
    keyed_tracks = tracks.filter(F.col("track_id") != "")
    id_groups = keyed_tracks.groupBy("track_id").agg(
        F.min("id").alias("other"), F.count("*").alias("rows")
    )
    duplicates = salted_lookup(
        keyed_tracks, id_groups.filter(F.col("rows") > 1), "track_id", spread_by="id"
    )
    return duplicates.select(F.col("id").alias("node"), "other")


def _build_rerelease_edges(
    tracks: DataFrame, track_artists: DataFrame, tolerance_ms: int
) -> DataFrame:
    """Build edges between rows with the same artist and title and durations within the tolerance.

    Durations are bucketed into bands narrow enough that all rows in a band match. Adjacent bands
    are linked if the maximum duration of one is within the tolerance of the minimum of the next.
    """
    title = strip("track_name")
    banded_tracks = tracks.filter(
        (title != "") & F.col("duration_ms").isNotNull()
    ).select(
        "id",
        "duration_ms",
        name_key(title).alias("title"),
        F.floor(F.col("duration_ms") / (tolerance_ms + 1)).alias("band"),
    )
    artist_tracks = banded_tracks.join(
        track_artists.withColumnRenamed("track_id", "id"), "id"
    )
    artist_tracks = materialize(artist_tracks, "credited_songs")
    band_keys = ["artist_id", "title", "band"]
    band_window = Window.partitionBy("artist_id", "title").orderBy("band")
    within_tolerance = (
        F.col("shortest").cast("bigint") - F.lag("longest").over(band_window)
        <= tolerance_ms
    )
    previous_band_min_id = F.when(within_tolerance, F.lag("first").over(band_window))
    bands = (
        artist_tracks.groupBy(*band_keys)
        .agg(
            F.min("id").alias("first"),
            F.count("*").alias("rows"),
            F.min("duration_ms").alias("shortest"),
            F.max("duration_ms").alias("longest"),
        )
        .withColumn(
            "other",
            F.coalesce(previous_band_min_id, F.when(F.col("rows") > 1, F.col("first"))),
        )
        .filter(F.col("other").isNotNull())
    )
    matches = salted_lookup(
        artist_tracks, bands.select(*band_keys, "other"), band_keys, spread_by="id"
    )
    return matches.select(F.col("id").alias("node"), "other")
