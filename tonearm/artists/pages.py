"""Datasets for artist pages. To build a single page, apply `filter_catalog_by_artist` first."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonearm.artists.search import find_artist
from tonearm.catalog.names import resolve_names
from tonearm.catalog.views import join_track_credits, popularity_sort_key, with_genre
from tonearm.functions.display import format_count, duration_text
from tonearm.functions.numbers import rounded_mean
from tonearm.functions.text import non_empty, truncate_text
from tonearm.operators.ranking import rank_skewed_groups, top_k_per_group
from tonearm.operators.skew import find_hot_keys
from tonearm.schemas import AUDIO_FEATURES
from tonearm.sources.tables import Catalog
from tonearm.traffic.usage import count_requests_by_page
from tonearm.workspace import materialize

# Decimal places of each average in a profile.
_DECIMAL_PLACES = {"popularity": 1, "tempo": 1, **dict.fromkeys(AUDIO_FEATURES, 3)}
_CHART_LABEL_LENGTH = 25
_DISCOGRAPHY_FEATURES = (
    "danceability",
    "energy",
    "loudness",
    "tempo",
    "valence",
    "acousticness",
    "speechiness",
    "instrumentalness",
    "liveness",
)


def filter_catalog_by_artist(catalog: Catalog, name: str) -> Catalog:
    """Filter the catalog to the named artist, their track links and their tracks.

    The id filter is pushed down to the ``track_artists`` scan, so only that artist's rows shuffle.
    """
    matches = find_artist(catalog.artists, name).take(1)
    artist_filter = F.col("artist_id").isin([artist.artist_id for artist in matches])
    links = materialize(catalog.track_artists.filter(artist_filter), "links")
    tracks = catalog.tracks.join(
        links.select(F.col("track_id").alias("id")), "id", "left_semi"
    )
    return Catalog(catalog.genres, catalog.artists.filter(artist_filter), tracks, links)


def get_artist_tracks(catalog: Catalog) -> DataFrame:
    """Return the tracks credited to each artist, excluding tracks without a genre."""
    return join_track_credits(
        catalog._replace(tracks=with_genre(catalog.tracks, catalog.genres))
    )


def _popularity_sort_order() -> list[Column]:
    return [F.desc("popularity"), F.asc("id")]


def build_discographies(catalog: Catalog) -> DataFrame:
    """Return each artist's tracks, ranked by descending popularity."""
    hot_keys = find_hot_keys(catalog.track_artists, "artist_id")
    ranked = rank_skewed_groups(
        get_artist_tracks(catalog), "artist_id", _popularity_sort_order(), hot_keys
    )
    return ranked.select(
        "artist_id",
        "artist_name",
        "rank",
        "id",
        "track_name",
        "album_name",
        F.zeroifnull("popularity").alias("popularity"),
        "duration_ms",
        duration_text(F.zeroifnull("duration_ms")).alias("duration_text"),
        *_DISCOGRAPHY_FEATURES,
        "explicit",
        "genre_name",
    )


def top_tracks(catalog: Catalog, k: int = 15) -> DataFrame:
    """Return each artist's ``k`` most popular tracks, with titles truncated for chart labels."""
    ranked = top_k_per_group(
        get_artist_tracks(catalog), ["artist_id"], _popularity_sort_order(), k
    )
    return ranked.select(
        "artist_id",
        "artist_name",
        "rank",
        "id",
        truncate_text("track_name", _CHART_LABEL_LENGTH).alias("label"),
        F.zeroifnull("popularity").alias("popularity"),
    )


def _aggregate_artist_stats(catalog: Catalog) -> DataFrame:
    """Aggregate tracks per artist. Unlike in the catalog reports, averages treat nulls as 0."""
    avg_exprs = (
        rounded_mean(F.zeroifnull(name), decimals).alias(f"avg_{name}")
        for name, decimals in _DECIMAL_PLACES.items()
    )
    genre_names = F.sort_array(F.collect_set(non_empty("genre_name")))
    return (
        get_artist_tracks(catalog)
        .groupBy("artist_id", "artist_name")
        .agg(
            F.count("*").alias("total_tracks"),
            *avg_exprs,
            F.array_join(genre_names, ", ").alias("genres"),
            F.min_by("track_name", popularity_sort_key()).alias("top_track"),
        )
    )


def profiles(catalog: Catalog) -> DataFrame:
    """Return the track count, feature averages and genres of each artist with tracks."""
    return _aggregate_artist_stats(catalog).drop("top_track")


def fingerprints(artist_profiles: DataFrame) -> DataFrame:
    """Unpivot each profile's seven audio features into rows, numbered in radar chart axis order."""
    feature_structs = [
        F.struct(
            F.lit(position).alias("position"),
            F.lit(feature.capitalize()).alias("feature"),
            F.col(f"avg_{feature}").alias("value"),
        )
        for position, feature in enumerate(AUDIO_FEATURES, start=1)
    ]
    return artist_profiles.select(
        "artist_id", "artist_name", F.inline(F.array(*feature_structs))
    )


def build_artist_cards(catalog: Catalog) -> DataFrame:
    """Build each artist's header card. Artists without tracks get only a name and an initial."""
    artist_stats = _aggregate_artist_stats(catalog).drop("artist_name")
    return catalog.artists.join(artist_stats, "artist_id", "left").select(
        "artist_id",
        "artist_name",
        F.upper(F.substring("artist_name", 1, 1)).alias("initial"),
        "total_tracks",
        format_count(F.col("total_tracks"), "track").alias("track_label"),
        "genres",
        "avg_popularity",
        "top_track",
    )


def lookup_requested_cards(requests: DataFrame, catalog: Catalog) -> DataFrame:
    """Return each requested name with its request count and the matching artist's card, if any."""
    pages = resolve_names(
        count_requests_by_page(requests), "term", catalog.artists, "artist", "left"
    )
    requested_artists = catalog.artists.join(pages, "artist_id", "left_semi")
    cards = build_artist_cards(catalog._replace(artists=requested_artists))
    return pages.join(cards, "artist_id", "left").select(
        "term", "requests", *cards.columns
    )
