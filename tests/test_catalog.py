"""Test the catalog rules on small inputs with hand-computed expected results."""

import pytest

from tests.support import create_catalog, create_df, rows
from tonearm import schemas
from tonearm.artists import search
from tonearm.catalog.cleaning import clean_delivery
from tonearm.catalog.duplicates import find_duplicate_groups
from tonearm.plans.scratch import create_temp_store

DELIVERY_COLUMNS = (
    "artists",
    "track_name",
    "popularity",
    "duration_ms",
    "explicit",
    "energy",
    "track_genre",
)
DELIVERY_ROWS = [
    ("Ana; Bo", "Rain", "80", "179999", "True", "0.25", "pop"),
    ("Ana", "Rain", "60", "180000", "False", "0.75", "rock"),
    ("Ana;Ana", "Sun", None, "299999", "1", None, "pop"),
    ("Ana", "Fog", "90", "300000", None, "0.5", None),
    ("bo", "Hail", "10", None, "TRUE", "0.5", "rock"),
    (None, None, "20", "61000", "false", "1.0", "pop"),
]


def test_clean_delivery_supports_custom_null_markers(spark):
    raw_row = {
        "track_name": "NA",
        "album_name": "?",
        "popularity": "-999",
        "tempo": "-999",
    }
    cleaned_df = clean_delivery(
        create_df(spark, schemas.RAW_CATALOG, [raw_row]), markers=["?", "-999"]
    )
    assert rows(cleaned_df, *raw_row) == [("NA", None, None, None)]


def test_unmatched_terms_suggest_closest_artist_with_ties_broken_by_lowest_id(spark):
    artists_df = create_df(
        spark, schemas.ARTISTS, [(5, "Mára"), (2, "Mira"), (1, "Marla K"), (9, "X")]
    )
    terms = ["MARA", "Mora", "Mora", "Maraa", "Nobody at all", "🌙", "", None]
    requests = [{"kind": "artist", "term": term} for term in terms]
    requests.append({"kind": "search", "term": "M"})
    suggestions_df = search.suggest_artist_names(
        create_df(spark, schemas.APP_REQUESTS, requests), artists_df
    )
    assert rows(suggestions_df) == [
        ("Maraa", 1, 5, "Mára", 1),
        ("Mora", 2, 2, "Mira", 1),
        ("Nobody at all", 1, None, None, None),
        ("🌙", 1, 9, "X", 1),
    ]


def test_duplicates_are_grouped_transitively_by_duration_and_external_id(spark):
    columns = ("id", "track_id", "track_name", "duration_ms", "popularity")
    tracks = [
        (1, "a", "Rain", 100_000, None),
        (2, "b", " RÁIN", 102_000, 5),
        (3, "c", "rain", 104_000, 5),
        (4, "c", "Other title", 1, 1),
        (5, "", "Rain", 106_001, 9),
        (6, "", " ", 106_001, 9),
    ]
    catalog = create_catalog(
        spark,
        tracks=[dict(zip(columns, track)) for track in tracks],
        track_artists=[(track[0], 77) for track in tracks],
    )
    groups = rows(find_duplicate_groups(catalog.tracks, catalog.track_artists))
    assert groups == [
        *((n, 1, 4, n == 2) for n in (1, 2, 3, 4)),
        (5, 5, 1, True),
        (6, 6, 1, True),
    ]
