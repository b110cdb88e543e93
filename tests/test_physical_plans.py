"""Tests for physical plan properties that cannot be verified from query results alone."""

import re

import pytest

from tests.support import LARGE_DATA_CONF, get_final_plan, recorded_plans, settings
from tonearm.artists import pages
from tonearm.artists import queries as artists
from tonearm.catalog import queries as catalog
from tonearm.listening import queries as listening
from tonearm.models import queries as models
from tonearm.schemas import ARTIST_FIELD
from tonearm.sources.tables import read_catalog
from tonearm.traffic import queries as traffic


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (catalog.fastest_genres, {"tempo", "genre_id", "genre_name"}),
        (listening.top_listened_artists, {"ms_played", ARTIST_FIELD}),
    ],
)
def test_scans_prune_unused_columns(spark, odd_dir, query, columns):
    scans = re.findall(
        r"FileScan parquet \[(.*?)\]", get_final_plan(query(spark, odd_dir))
    )
    assert set(re.findall(r"(\w+)#", ",".join(scans))) == columns


@pytest.mark.parametrize(
    ("query", "parser"),
    [
        (listening.hours_by_year, "regexp_extract"),
        (traffic.rolling_visitors_approx, "regexp_replace"),
    ],
)
def test_filter_does_not_duplicate_parse_expression(spark, odd_dir, query, parser):
    assert get_final_plan(query(spark, odd_dir)).count(f"{parser}(") == 1


@pytest.mark.parametrize(
    "query",
    [
        artists.artist_search,
        artists.missed_artist_suggestions,
        artists.artist_collaborations,
        listening.track_completion_rates,
        traffic.search_to_view_conversion,
    ],
)
def test_large_tables_are_neither_broadcast_nor_cross_joined(spark, odd_dir, query):
    with settings(spark, LARGE_DATA_CONF):
        assert not re.search(
            "Broadcast|Cartesian", get_final_plan(query(spark, odd_dir))
        )


@pytest.mark.parametrize(
    ("query", "most"), [(models.skip_prediction, 2), (listening.plays_catalog_match, 1)]
)
def test_plays_scan_count_is_bounded(spark, odd_dir, query, most):
    with settings(spark, LARGE_DATA_CONF), recorded_plans(spark) as plans:
        query(spark, odd_dir).collect()
    scans = re.findall(rf"FileScan parquet \[seq#[^\]]*{ARTIST_FIELD}", "".join(plans))
    assert 1 <= len(scans) <= most


def test_concurrent_listening_shuffles_plays_once_before_unpivoting(spark, odd_dir):
    with settings(spark, LARGE_DATA_CONF):
        plan = get_final_plan(listening.concurrent_listening(spark, odd_dir))
    steps = re.findall(
        r"hashpartitioning\([^)]*\)|Generate stack", re.sub(r"#\w+|, \d+", "", plan)
    )
    assert steps[::-1] == [
        "hashpartitioning(username, slot)",
        "Generate stack",
        "hashpartitioning(username)",
    ]


def test_artist_filter_is_pushed_down_to_track_artists_scan(spark, sample_dir):
    full_catalog = read_catalog(spark, sample_dir)
    artist = full_catalog.artists.join(full_catalog.track_artists, "artist_id").first()
    with recorded_plans(spark) as plans:
        filtered_catalog = pages.filter_catalog_by_artist(
            full_catalog, artist.artist_name
        )
    assert (
        f"EqualTo(artist_id,{artist.artist_id})" in plans[-1]
        and "Exchange" not in plans[-1]
    )
    track_artist_files = set(full_catalog.track_artists.inputFiles())
    assert track_artist_files.isdisjoint(
        pages.build_discographies(filtered_catalog).inputFiles()
    )


def test_artist_search_salts_common_name_substrings(spark, odd_dir):
    with settings(spark, LARGE_DATA_CONF):
        plan = get_final_plan(artists.artist_search(spark, odd_dir))
    assert re.search(r"hashpartitioning\(_digest#\w+, _salt#", plan)
