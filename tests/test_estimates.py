"""Tests that sketch-based queries stay within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from tests.support import LARGE_DATA_CONF, rows, run_duckdb_sql, settings
from tonearm.catalog.queries import genre_feature_quantiles_approx
from tonearm.listening import audiences
from tonearm.listening.duckdb_sql import MUSIC_PLAYS
from tonearm.listening.queries import artist_reach_approx, heavy_tracks_approx
from tonearm.schemas import ARTIST_FIELD, TRACK_FIELD
from tonearm.traffic.duckdb_sql import ACCESS_LOG_PARSE
from tonearm.traffic.queries import rolling_visitors_approx


@pytest.fixture(params=["sample", "odd"])
def tables(request, spark, data_root, odd_dir):
    with settings(spark, LARGE_DATA_CONF):
        yield str(data_root / "sf0.1") if request.param == "sample" else odd_dir


def near(true_count):
    return pytest.approx(true_count, rel=0.05, abs=2 if true_count else 0)


def test_artist_reach(spark, tables):
    exact_sql = f"""
    SELECT artist, coalesce(play_year::VARCHAR, 'all') AS period, count(*) AS plays,
           count(DISTINCT nullif(username, '')) AS listeners
    FROM ({MUSIC_PLAYS}) WHERE artist <> '' AND played_at IS NOT NULL
    GROUP BY artist, ROLLUP (play_year)
    """
    expected = [
        (*row[:3], near(row[3])) for row in rows(run_duckdb_sql(exact_sql, tables))
    ]
    assert rows(artist_reach_approx(spark, tables)) == expected


def test_rolling_visitors(spark, tables):
    exact_sql = f"""
    WITH visits AS (SELECT ingest_ts::DATE AS seen, ip FROM ({ACCESS_LOG_PARSE}) WHERE parsed)
    SELECT seen, count(*) AS requests, count(DISTINCT ip) AS daily,
           (SELECT count(DISTINCT ip) FROM visits w WHERE w.seen BETWEEN v.seen - 6 AND v.seen)
    FROM visits v GROUP BY seen
    """
    expected = [
        (*row[:2], *map(near, row[2:]))
        for row in rows(run_duckdb_sql(exact_sql, tables))
    ]
    assert rows(rolling_visitors_approx(spark, tables)) == expected


def test_feature_quantiles(spark, tables):
    features = (
        "popularity, duration_ms, energy, danceability, acousticness, tempo, loudness"
    )
    exact_sql = f"""
    SELECT genre_name, name, list(value ORDER BY value)
    FROM (UNPIVOT (SELECT genre_name, columns({features.split(", ")})::DOUBLE
                   FROM tracks JOIN genres USING (genre_id)) ON {features})
    GROUP BY ALL
    """
    actual = rows(genre_feature_quantiles_approx(spark, tables))
    for row, (*key, values) in zip(
        actual, rows(run_duckdb_sql(exact_sql, tables)), strict=True
    ):
        assert row[:3] == (*key, len(values))
        rank_tolerance = 0.001 * len(values) + 1
        for quantile, estimate in zip((0.1, 0.5, 0.9), row[3:]):
            min_rank = bisect_left(values, estimate) + 1
            max_rank = bisect_right(values, estimate)
            assert min_rank <= max_rank
            assert (
                min_rank - rank_tolerance
                <= quantile * len(values)
                <= max_rank + rank_tolerance
            )


def assert_finds_heavy_hitters(actual, counts):
    total = sum(counts.values())
    estimates = {(track, artist): estimate for track, artist, estimate, _ in actual}
    assert {row[3] for row in actual} == {total}
    assert all(
        pair in estimates for pair, count in counts.items() if count >= 0.002 * total
    )
    for pair, estimate in estimates.items():
        assert counts[pair] >= 0.001 * total >= abs(estimate - counts[pair])


def test_heavy_tracks(spark, tables):
    exact_sql = f"""
    SELECT track, artist, count(*) FROM ({MUSIC_PLAYS}) WHERE track_label <> '' GROUP BY ALL
    """
    counts = {
        (track, artist): count
        for track, artist, count in rows(run_duckdb_sql(exact_sql, tables))
    }
    assert_finds_heavy_hitters(rows(heavy_tracks_approx(spark, tables)), counts)


def test_finds_heavy_hitters_when_long_tail_exceeds_sketch_capacity(spark):
    title = F.expr("if(id % 500 < 40, concat('1:', id % 500), concat('rare ', id))")
    plays = spark.range(100_000).select(
        title.alias(TRACK_FIELD), F.lit(":é").alias(ARTIST_FIELD)
    )
    exact_counts = rows(plays.groupBy(*plays.columns).count())
    assert_finds_heavy_hitters(
        rows(audiences.find_heavy_hitter_tracks(plays)),
        {row[:2]: row[2] for row in exact_counts},
    )
