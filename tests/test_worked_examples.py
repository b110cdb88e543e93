"""End-to-end query tests on a small synthetic dataset with hand-computed expected results."""

import json
from datetime import date, datetime

import pytest

from tests.odd_tables import write_table
from tests.support import create_df, rows
from tonearm import schemas
from tonearm.artists import queries as artists
from tonearm.listening import queries as listening
from tonearm.listening import sequences, summaries
from tonearm.listening.messages import build_latest_feed
from tonearm.schemas import ARTIST_FIELD, TRACK_FIELD

MS_PER_HOUR = 3_600_000
PLAY_COLUMNS = (
    "username",
    "ts",
    ARTIST_FIELD,
    TRACK_FIELD,
    "ms_played",
    "track_id",
    "platform",
)


def build_play_records(*plays):
    return [
        {"seq": seq, **dict(zip(PLAY_COLUMNS, play))} for seq, play in enumerate(plays)
    ]


@pytest.fixture(scope="module")
def service(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("service")

    def write(table, columns, *values):
        write_table(
            data_dir, table, [dict(zip(columns.split(), row)) for row in values]
        )

    write("genres", "genre_id genre_name", (1, "pop"), (2, "rock"))
    write("artists", "artist_id artist_name", (1, "Zoë"), (2, "Bo"), (3, "Unheard"))
    tracks = [(10, "s", "Sun", 50, 1), (11, "s", "Sun", 70, 2)]
    tracks += [(12, "m", "M" * 26, None, 1), (13, "", "Rain", 90, None)]
    write("tracks", "id track_id track_name popularity genre_id", *tracks)
    write(
        "track_artists",
        "track_id artist_id",
        (10, 1),
        (11, 1),
        (12, 1),
        (13, 2),
        (99, 2),
    )
    write(
        "app_requests",
        "kind term",
        ("artist", "ZOE"),
        ("artist", "zoe "),
        ("search", "Bo"),
    )
    plays = build_play_records(
        ("ann", "2020-12-31", "Zoë", "Sun", 2 * MS_PER_HOUR, "s"),
        ("ann", "2021-01-01", "Zoë", "Sun", MS_PER_HOUR, None),
        ("ann", "2021-01-02", "Bo", " rain", 3 * MS_PER_HOUR, "unknown"),
        ("bob", "2020-12-05", "Cy", "Fog", 4 * MS_PER_HOUR, None),
        ("bob", "2021-02-05", "Cy", "Fog", MS_PER_HOUR, ""),
        ("bob", "2021-01-05", None, None, MS_PER_HOUR, None),
    )
    write_table(data_dir, "plays", plays)
    return str(data_dir)


DECEMBER = date(2020, 12, 1)
JANUARY = date(2021, 1, 1)
FEBRUARY = date(2021, 2, 1)
EXPECTED_RESULTS = {
    listening.listener_year_review: [
        ("ann", 2020, 1, 2.0, 1, 1, "Zoë", "Sun — Zoë", 1),
        ("ann", 2021, 2, 4.0, 2, 1, "Bo", " rain — Bo", 2),
        ("bob", 2020, 1, 4.0, 1, 1, "Cy", "Fog — Cy", 1),
        ("bob", 2021, 1, 1.0, 1, 0, "Cy", "Fog — Cy", 1),
    ],
    listening.listener_cohort_retention: [
        (DECEMBER, 0, 2, 2, 1.0),
        (DECEMBER, 1, 2, 1, 0.5),
        (DECEMBER, 2, 2, 1, 0.5),
    ],
    listening.artist_monthly_chart: [
        (DECEMBER, 1, "Cy", 4 * MS_PER_HOUR, None, 1),
        (DECEMBER, 2, "Zoë", 2 * MS_PER_HOUR, None, 1),
        (JANUARY, 1, "Bo", 3 * MS_PER_HOUR, None, 1),
        (JANUARY, 2, "Zoë", MS_PER_HOUR, 2, 2),
        (FEBRUARY, 1, "Cy", MS_PER_HOUR, None, 2),
    ],
    listening.plays_catalog_match: [
        (0, "id", 10, 2),
        (1, "name", 10, 2),
        (2, "name", 13, 1),
        (3, "none", None, 0),
        (4, "none", None, 0),
    ],
    listening.catalog_gaps: [("Cy", "Fog", 2, 1, 5.0)],
    listening.genre_listening_by_year: [
        (2020, "pop", 1, 1.0, pytest.approx(1 / 6)),
        (2020, "rock", 1, 1.0, pytest.approx(1 / 6)),
        (2020, None, 1, 4.0, pytest.approx(4 / 6)),
        (2021, None, 3, 5.0, 1.0),
    ],
    artists.artist_demand: [
        (1, "Zoë", 3, 70, 1, 2, 1, 3 * MS_PER_HOUR),
        (2, "Bo", 1, 90, 0, 1, 1, 3 * MS_PER_HOUR),
        (3, "Unheard", 0, None, 0, 0, 0, 0),
    ],
    artists.artist_top_tracks: [
        (1, "Zoë", 1, 11, "Sun", 70),
        (1, "Zoë", 2, 10, "Sun", 50),
        (1, "Zoë", 3, 12, "M" * 25 + "...", 0),
    ],
}


@pytest.mark.parametrize("query", EXPECTED_RESULTS)
def test_query_returns_expected_rows(spark, service, query):
    assert rows(query(spark, service)) == EXPECTED_RESULTS[query]


def test_extreme_play_durations_do_not_overflow(spark):
    extreme_play = ("ann", "2021-01-01", "A", "x", 9 * 10**18)
    plays = create_df(
        spark, schemas.PLAYS, build_play_records(extreme_play, extreme_play)
    )
    assert rows(summaries.totals(plays)) == [(2, 5e12)]
    assert rows(summaries.top_artists(plays)) == [(1, "A", 5e12)]
    assert rows(summaries.hours_by_year(plays)) == [(2021, 5e12)]


def test_feed_returns_latest_offsets_despite_duplicate_and_malformed_messages(spark):
    def build_message(offset, partition=0):
        return (
            offset,
            partition,
            json.dumps({"episode_name": f"No. {offset}", "ms_played": 1_500}),
        )

    messages = [
        *map(build_message, [*range(99), *[5] * 12, 98]),
        (99, 0, "{"),
        build_message(7, 1),
    ]
    feed = build_latest_feed(create_df(spark, schemas.MESSAGES, messages))
    expected = [
        (rank, f"No. {n}", 2) for rank, n in enumerate([*range(90, 99), 7], start=1)
    ]
    assert rows(feed, "rank", "title", "seconds") == expected


def test_concurrency_counts_only_overlaps_on_different_platforms(spark):
    plays = build_play_records(
        ("ann", "2021-01-02T01:00:00", None, None, 2 * MS_PER_HOUR, None, "phone"),
        ("ann", "2021-01-02T01:00:00", None, None, MS_PER_HOUR, None, "phone"),
        ("ann", "2021-01-02T07:30:00.0009", None, None, 8 * MS_PER_HOUR, None, None),
        ("bob", "1969-12-31T23:00:00", None, None, MS_PER_HOUR, None, "car"),
        ("bob", "1970-01-01", None, None, MS_PER_HOUR, None, "tv"),
        ("bob", "1970-01-01", None, None, 25 * MS_PER_HOUR, None, "faulty"),
    )
    assert rows(
        sequences.compute_concurrency(create_df(spark, schemas.PLAYS, plays))
    ) == [
        ("ann", 8.5 * MS_PER_HOUR, 1.5 * MS_PER_HOUR, 2, datetime(2021, 1, 1, 23, 30)),
        ("bob", 2 * MS_PER_HOUR, 0, 1, None),
    ]


def test_duplicate_nested_and_incomplete_plays_are_not_concurrent(spark):
    raw_plays = [
        ("ann", "01:00:10", 10_000, "phone"),
        ("ann", "01:00:02", 1_000, "phone"),
        ("ann", "01:00:04", 4_000, "phone"),
        ("ann", "01:00:12", 7_000, "phone"),
        ("ann", "01:00:14", 2_000, None),
        ("ann", "01:00:14", 1_000, ""),
        ("ann", "01:00:15", 2_000, "unknown"),
        *(("ann", "01:00:05", ms, "tv") for ms in (None, 0, -5)),
        ("ann", "25:00:00", 1_000, "tv"),
        ("ann", None, 1_000, "tv"),
        *((user, "01:00:05", 1_000, "tv") for user in (None, "")),
        # Plays on two platforms end exactly when plays on two others start.
        *(("bob", "02:59:59", 1_000, platform) for platform in ("tv", "TV")),
        *(("bob", "03:00:01", 2_000, platform) for platform in ("car", "web")),
    ]
    play_rows = [
        (user, t and f"2021-01-01T{t}", None, None, ms, None, platform)
        for user, t, ms, platform in raw_plays
    ]
    plays = create_df(spark, schemas.PLAYS, build_play_records(*play_rows, *play_rows))
    assert rows(sequences.compute_concurrency(plays)) == [
        ("ann", 15_000, 0, 1, None),
        ("bob", 3_000, 3_000, 2, datetime(2021, 1, 1, 2, 59, 58)),
    ]
    assert rows(sequences.compute_concurrency(plays.limit(0))) == []


def test_transitions_span_midnight_but_not_long_gaps(spark):
    times = "01T23:50:00 02T00:20:00 02T00:20:00 02T00:50:01 02T00:55:00 02T00:58:00".split()
    raw_plays = [("ann", time, track) for time, track in zip(times, "xyyxxz")]
    raw_plays += [("bob", times[0], "x"), ("bob", times[0], "y")]
    plays = build_play_records(
        *((user, f"2021-01-{time}", "A", track) for user, time, track in raw_plays)
    )
    assert rows(
        sequences.compute_track_transitions(create_df(spark, schemas.PLAYS, plays))
    ) == [
        ("A", "x", 1, "A", "y", 2, 2, 2 / 3),
        ("A", "x", 2, "A", "z", 1, 1, 1 / 3),
    ]
