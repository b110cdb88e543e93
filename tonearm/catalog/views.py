"""Catalog views shared by multiple jobs."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonearm import schemas
from tonearm.operators.ranking import first_per_group
from tonearm.operators.skew import salted_lookup
from tonearm.sources.tables import Catalog


def with_genre(tracks: DataFrame, genres: DataFrame, how: str = "inner") -> DataFrame:
    """Add ``genre_name``. Tracks with no matching genre are dropped unless ``how`` is ``left``."""
    joined = salted_lookup(tracks, genres, "genre_id", how, spread_by="id")
    return joined.select(*tracks.columns, "genre_name")


def deduplicate_recordings(tracks: DataFrame) -> DataFrame:
    """Keep the row with the lowest ``id`` for each non-empty external ``track_id``.

    The same recording may be listed once per genre.
    """
    return first_per_group(tracks.filter(F.col("track_id") != ""), ["track_id"], ["id"])


def popularity_sort_key() -> Column:
    """Return a sort key that puts the most popular track first, nulls last, with ties by ``id``."""
    nulls_last_value = 1 << 32
    return F.struct(
        F.coalesce(-F.col("popularity").cast("bigint"), F.lit(nulls_last_value)), "id"
    )


def join_track_credits(catalog: Catalog) -> DataFrame:
    """Return one row per track and credited artist, deduplicating the links between them.

    Links that reference a missing track or artist are dropped.
    """
    links = catalog.track_artists.withColumnRenamed("track_id", "id")
    artists = catalog.artists
    credits = salted_lookup(
        links.distinct(), artists, "artist_id", spread_by="id", census=links
    )
    return salted_lookup(
        credits, catalog.tracks, "id", spread_by="artist_id", census=links
    )


def denormalise_tracks(catalog: Catalog) -> DataFrame:
    """Enrich each track with ``genre_name``, ``artist_count`` and sorted ``artist_names``."""
    credits = (
        salted_lookup(
            catalog.track_artists, catalog.artists, "artist_id", spread_by="track_id"
        )
        .groupBy(F.col("track_id").alias("id"))
        .agg(
            F.count("*").alias("artist_count"),
            F.array_join(F.sort_array(F.collect_list("artist_name")), ";").alias(
                "artist_names"
            ),
        )
    )
    track_columns = [name for name in schemas.TRACKS.names if name != "genre_id"]
    enriched = with_genre(catalog.tracks, catalog.genres, "left").join(
        credits, "id", "left"
    )
    artist_count = F.zeroifnull("artist_count").alias("artist_count")
    return enriched.select(*track_columns, "genre_name", artist_count, "artist_names")


def count_table_rows(catalog: Catalog) -> DataFrame:
    """Return the row count of each catalog table as ``table_name`` and ``rows``."""
    counts = (
        df.select(F.lit(table_name).alias("table_name"), F.count("*").alias("rows"))
        for table_name, df in catalog._asdict().items()
    )
    return reduce(DataFrame.union, counts)


def compare_row_counts(before: Catalog, after: Catalog) -> DataFrame:
    """Return each table's row count before and after a load, and the number of rows inserted."""
    counts = count_table_rows(before).toDF("table_name", "rows_before")
    counts = counts.join(
        count_table_rows(after).toDF("table_name", "rows_after"), "table_name"
    )
    inserted = F.col("rows_after") - F.col("rows_before")
    return counts.select(
        "table_name", "rows_before", inserted.alias("rows_inserted"), "rows_after"
    )
