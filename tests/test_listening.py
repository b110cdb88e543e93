"""Tests for listening aggregations on a small set of plays with hand-computed results."""

import pytest

from tests.support import create_df, rows
from tonearm import schemas
from tonearm.listening import report, summaries
from tonearm.listening.plays import feed

FIELDS = (
    "ts",
    "ms_played",
    schemas.ARTIST_FIELD,
    schemas.TRACK_FIELD,
    "platform",
    "skipped",
)
PLAYS = [
    ("2021-12-31T23:30:00Z", 3_600_000, "Ana", "Rain", "ios", False),
    ("2021-12-31T23:30:00-05:00", 1_800_000, "Ana", "Rain", "", True),
    ("bad", 720_000, "Bo", None, "ios", True),
    ("2022-01-01T00:10:00Z", 360_000, None, "Sun", None, True),
    ("2022-06-01T08:00:00Z", 7_200_000, None, None, "web", False),
    ("2022-06-01T08:05:00Z", None, "Bo", "Hail", "ios", None),
]


def create_plays_df(spark, values):
    records = [
        {"seq": seq, **dict(zip(FIELDS, play))} for seq, play in enumerate(values)
    ]
    return create_df(spark, schemas.PLAYS, records)


@pytest.mark.parametrize(
    ("summary", "expected"),
    [
        (summaries.totals, [(6, 1.8)]),
        (summaries.top_artists, [(1, "Ana", 1.5), (2, "Bo", 0.2)]),
        (
            summaries.top_tracks,
            [(1, "Rain — Ana", "Rain", 1.5), (2, "Hail — Bo", "Hail", 0.0)],
        ),
        (summaries.hours_by_year, [(2021, 1.5), (2022, 0.1)]),
        (summaries.top_platforms, [(1, "ios", 3), (2, "unknown", 2)]),
        (summaries.most_skipped, [(1, "Ana", 1), (2, "Bo", 1)]),
    ],
)
def test_summaries(spark, summary, expected):
    assert rows(summary(create_plays_df(spark, PLAYS))) == expected


def test_count_plays_by_hour_zero_fills_missing_hours(spark):
    play_counts = {0: 1, 8: 1, 23: 2}
    expected = [
        (h, f"{h}:00", play_counts.get(h, 0), play_counts.get(h, 0) / 2)
        for h in range(24)
    ]
    assert (
        rows(summaries.count_plays_by_hour(create_plays_df(spark, PLAYS))) == expected
    )


def test_rankings_compare_milliseconds_before_rounding(spark):
    plays = create_plays_df(spark, [(None, 1000, "Ana"), (None, 1001, "Bo")])
    assert rows(summaries.top_artists(plays)) == [(1, "Bo", 0.0), (2, "Ana", 0.0)]


def test_report_does_not_overflow_on_extreme_play_durations(spark):
    plays = create_plays_df(spark, [(None, 2**63 - 1, "Ana")] * 3)
    total = (
        report.build_report_rows(report.aggregate_sections(plays))
        .filter("section = 'total_hours'")
        .first()
    )
    assert total.value == pytest.approx(3 * 2**63 / 3_600_000)


def test_feed_seconds_round_half_away_from_zero(spark):
    plays = create_plays_df(
        spark, [(None, ms) for ms in (499, 500, -1500, None, 2**63 - 1)]
    )
    actual = rows(feed(plays, "seq"), "seq", "seconds")
    assert actual == list(enumerate([0, 1, -2, 0, 9_223_372_036_854_776]))
