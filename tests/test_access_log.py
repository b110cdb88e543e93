"""Test the access log parser against the reference regex. All log lines are synthetic."""

import random
import re
import time
from datetime import date, datetime

from tests.support import create_df, rows
from tonearm import schemas
from tonearm.traffic.access_log import LINE_PATTERN, compute_ingest_lag, parse_lines

LOG_LINE = (
    '192.0.2.1 - - [01/Mar/2025:23:59:00 +0000] "GET /a HTTP/1.1" 200 5 "-" "Browser"'
)


def parse_log_fields(spark, lines):
    parsed_df = parse_lines(
        create_df(spark, "place int, line string", enumerate(lines))
    )
    return [
        row[1:]
        for row in rows(parsed_df, "place", "ip", "time_text", "request", "status")
    ]


def test_parsed_fields_match_regex_capture_groups(spark):
    rng = random.Random(0)
    fragments = [*'[[]]""  \t\r1a🌙', '] "', '" 2', "a b", '[t] "', '[t] "a b" 3']
    lines = [
        "".join(rng.choices(fragments, k=rng.randrange(18))) for _ in range(40_000)
    ]
    matches = [re.match(LINE_PATTERN, line, re.ASCII) for line in lines]
    assert 0.2 < sum(map(bool, matches)) / len(lines) < 0.8
    expected = [match.groups() if match else (None,) * 4 for match in matches]
    assert parse_log_fields(spark, lines) == expected


def test_pathological_lines_parse_in_linear_time(spark):
    fragments = ["[", '[x] "', '[x] "a b ', '" 1', "] ", " "]
    pathological_lines = [
        "x" * 4_000 + fragment * 40_000 + '] " ' for fragment in fragments
    ]
    parse_log_fields(spark, [LOG_LINE])
    start_time = time.perf_counter()
    actual = parse_log_fields(
        spark, [*pathological_lines, *(LOG_LINE + line for line in pathological_lines)]
    )
    assert time.perf_counter() - start_time < len(pathological_lines)
    assert [status for *_, status in actual] == [None] * len(fragments) + ["200"] * len(
        fragments
    )


def test_ingest_lag_counts_lines_ingested_on_a_later_day(spark):
    ingest_times = [datetime(2025, 3, 1, 23, 59, 10), datetime(2025, 3, 2, 0, 0, 50)]
    lines_df = create_df(
        spark,
        schemas.ACCESS_LOG,
        [*((ts, LOG_LINE) for ts in ingest_times), (ingest_times[0], "?")],
    )
    actual = rows(compute_ingest_lag(parse_lines(lines_df)))
    assert actual == [(date(2025, 3, 1), 2, 1, date(2025, 3, 2), 60, 110)]
