"""Check that streaming results match batch results across micro-batch boundaries and restarts.

The edge-case tables are shuffled by event time, so each batch after the first has many late rows.
"""

import json
import os
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.files import write_files
from tests.odd_tables import write_table
from tests.support import (
    assert_matches_sql,
    recorded_plans,
    rows,
    settings,
    stopping_after,
)
from tonearm.plans.listening import run_listening_report_pipeline
from tonearm.schemas import ARTIST_FIELD
from tonearm.sources import log_archive, whole_files
from tonearm.sources.file_streams import BATCH_BYTES_SETTING
from tonearm.sources.folders import Folder
from tonearm.sources.log_archive import LogArchive, stream_log_lines
from tonearm.sources.tables import read_table, read_tables, stream_table
from tonearm.sources.topics import FolderTopic
from tonearm.streaming import duckdb_sql, history, logs, plays, requests, totals


@pytest.fixture
def out(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.fixture
def feed_with_a_stop(spark, odd_dir, tmp_path):
    """Stream an edge-case table in three batches. The second fails after a write and is replayed."""

    def feed(table, start_query, fail_after):
        records = pq.read_table(f"{odd_dir}/{table}.parquet").to_pylist()

        def run_batch(part):
            write_table(tmp_path, table, records[part::3], f"{part}.parquet")
            start_query(stream_table(spark, str(tmp_path), table)).awaitTermination()

        run_batch(0)
        with stopping_after(*fail_after):
            run_batch(1)
        run_batch(2)

    return feed


TOTALS_WRITE_TARGET = (totals, "replace_partitions")


def test_listening_results(spark, odd_dir, out, feed_with_a_stop):
    feed_with_a_stop(
        "play_messages", lambda s: plays.follow_listening(s, out), TOTALS_WRITE_TARGET
    )
    report_df = spark.read.schema(plays.read_listening_results(spark, out).schema).json(
        f"{out}/report"
    )
    assert_matches_sql(report_df, duckdb_sql.LISTENING_REPORT_STREAM, odd_dir)
    valid_count = report_df.filter("section = 'total_events'").first().value
    rejected_count = spark.read.parquet(f"{out}/rejects/*").count()
    assert (
        valid_count + rejected_count
        == read_table(spark, odd_dir, "play_messages").count()
    )


def test_distinct_plays(spark, odd_dir, out, feed_with_a_stop):
    feed_with_a_stop(
        "plays", lambda s: plays.follow_distinct_plays(s, out), (plays, "write_batch")
    )
    assert_matches_sql(
        plays.distinct_plays(spark, out), duckdb_sql.PLAY_DEDUP_STREAM, odd_dir
    )


def test_daily_genre_listening(spark, odd_dir, out, feed_with_a_stop):
    catalog = read_tables(spark, odd_dir, "tracks", "genres")
    feed_with_a_stop(
        "plays", lambda s: plays.follow_genre_days(s, *catalog, out), (Folder, "mark")
    )
    result = plays.read_daily_genre_listening(spark, out)
    assert_matches_sql(result, duckdb_sql.GENRE_DAILY_LISTENING_STREAM, odd_dir)


def test_usage_events(spark, odd_dir, out, feed_with_a_stop):
    artists = read_table(spark, odd_dir, "artists")
    topic = FolderTopic(f"{out}/topic")

    def start_query(stream):
        return requests.publish_usage(stream, artists, topic, out)

    feed_with_a_stop("app_requests", start_query, (FolderTopic, "publish"))
    result = requests.read_usage_events(spark, topic)
    assert_matches_sql(result, duckdb_sql.USAGE_EVENT_STREAM, odd_dir)
    payload_keys = {
        tuple(json.loads(payload)) for payload, in rows(topic.read(spark), "payload")
    }
    assert payload_keys == {("event", "query"), ("event", "artist")}


def test_visitor_sessions(spark, odd_dir, out, feed_with_a_stop):
    feed_with_a_stop(
        "app_requests", lambda s: requests.follow_sessions(s, out), TOTALS_WRITE_TARGET
    )
    result = requests.read_visitor_sessions(spark, out)
    assert_matches_sql(result, duckdb_sql.VISITOR_SESSIONS_STREAM, odd_dir)


def test_late_request_merges_sessions_across_midnight(spark, tmp_path, out):
    def run_batch(part, *timestamps):
        records = [
            {"requested_at": ts, "client_ip": "192.0.2.1", "kind": "search"}
            for ts in timestamps
        ]
        write_table(tmp_path, "app_requests", records, f"{part}.parquet")
        stream = stream_table(spark, str(tmp_path), "app_requests")
        requests.follow_sessions(stream, out).awaitTermination()
        sessions = requests.read_visitor_sessions(spark, out)
        return rows(sessions, "session_start", "session_end", "searches")

    evening = datetime(2025, 3, 1, 23, 30)
    night = datetime(2025, 3, 2, 0, 30)
    assert run_batch(0, evening, night) == [(evening, evening, 1), (night, night, 1)]
    assert run_batch(1, datetime(2025, 3, 2)) == [(evening, night, 3)]


def test_backlog_is_processed_in_bounded_batches_regardless_of_file_age(
    spark, tmp_path, out
):
    def run_query():
        query = plays.follow_distinct_plays(
            stream_table(spark, str(tmp_path), "plays"), out
        )
        query.awaitTermination()
        return query.lastProgress["batchId"]

    write_table(tmp_path, "plays", [{"ts": "new"}], "new.parquet")
    assert run_query() == 0
    for name in ("old", "older"):
        write_table(tmp_path, "plays", [{"ts": name}, {"ts": "new"}], f"{name}.parquet")
        os.utime(tmp_path / "plays.parquet" / f"{name}.parquet", (1, 1))
    with settings(spark, {BATCH_BYTES_SETTING: "1"}):
        assert run_query() == 2
    assert rows(plays.distinct_plays(spark, out), "ts") == [
        ("new",),
        ("old",),
        ("older",),
    ]


def test_trending_artists(spark, odd_dir, out, feed_with_a_stop):
    def start_query(stream):
        return requests.follow_trending(
            stream, read_table(spark, odd_dir, "artists"), out
        )

    feed_with_a_stop("app_requests", start_query, TOTALS_WRITE_TARGET)
    result = requests.read_trending_artists(spark, out)
    assert_matches_sql(result, duckdb_sql.TRENDING_ARTISTS_STREAM, odd_dir)


def test_error_rates(spark, odd_dir, out, feed_with_a_stop):
    feed_with_a_stop(
        "access_log", lambda s: logs.follow_error_rates(s, out), TOTALS_WRITE_TARGET
    )
    windows = logs.error_rates(spark, out)
    assert_matches_sql(windows, duckdb_sql.ERROR_RATE_WINDOWS_STREAM, odd_dir)
    valid_count = windows.select(F.sum("requests")).first()[0]
    rejected_count = spark.read.parquet(f"{out}/rejects/*").dropna().count()
    assert (
        valid_count + rejected_count == read_table(spark, odd_dir, "access_log").count()
    )


def test_log_archive_recovers_from_failure_between_file_moves(
    spark, odd_dir, out, feed_with_a_stop, monkeypatch
):
    archive = LogArchive(spark, f"{out}/archive", max_file_bytes=2000)

    def move_in_two_steps(files):
        for subset in (files.limit(3), files):
            whole_files.move_all(subset)

    monkeypatch.setattr(log_archive, "move_all", move_in_two_steps)

    def start_query(stream):
        return logs.archive_lines(stream, archive, out, interval=None)

    feed_with_a_stop("access_log", start_query, (whole_files, "move_all"))
    lines = archive.lines().withColumn("log_date", F.to_date("log_date"))
    assert_matches_sql(lines, duckdb_sql.LOG_ARCHIVE_STREAM, odd_dir)
    assert max(rows(archive.files(), "size_bytes")) <= (2000,)


def test_archiver_rolls_files_on_each_trigger_interval(spark, tmp_path, out):
    archive = LogArchive(spark, f"{out}/archive")
    lines = stream_log_lines(
        spark, write_files(tmp_path / "logs", {"access.log.1": "first\n"})
    )
    query = logs.archive_lines(lines, archive, out, interval="1 second")
    try:
        query.processAllAvailable()
        write_files(tmp_path, {"access.log": "second\n"})
        (tmp_path / "access.log").rename(tmp_path / "logs" / "access.log.2")
        query.processAllAvailable()
    finally:
        query.stop()
    assert rows(archive.files(), "content") == [(b"first\n",), (b"second\n",)]


def test_uploads_are_published_exactly_once_in_order_and_appear_in_reports(
    spark, tmp_path, out
):
    def upload(folder, file_index, content):
        path = f"{folder}/Streaming_History_Audio_{file_index}.json"
        return write_files(tmp_path / "uploads", {path: content})

    # The events and the truncated file are synthetic test data.
    events = [
        {
            "master_metadata_album_artist_name": "Ana",
            "ms_played": 180_000,
            "x": {"n": n, "y": None},
        }
        for n in range(20)
    ]
    topic = FolderTopic(f"{out}/topic")
    uploads_dir = upload("ann", 0, json.dumps(events, indent=2))
    with stopping_after(FolderTopic, "publish"):
        history.ingest_history(spark, uploads_dir, topic, out).awaitTermination()
    upload("ann", 1, json.dumps([events[0], 5]))
    upload("bob", 0, "[]")
    upload("cy", 0, "[{")
    upload("cy", 1, "")

    for _ in range(2):
        assert rows(run_listening_report_pipeline(spark, uploads_dir, topic, out)) == [
            ("ann", 21, 1.1, "Ana", None, "unknown", None),
            ("bob", 0, 0.0, None, None, None, None),
        ]
    published = rows(topic.read(spark), "msg_offset", "payload")
    assert [json.loads(payload) for _, payload in published] == [*events, events[0], 5]
    assert rows(history.rejected_files(spark, out), "size_bytes") == [(0,), (2,)]

    plays.follow_listening(topic.stream(spark), f"{out}/live").awaitTermination()
    assert ("top_artists", "Ana", 1, 1.1) in rows(
        plays.read_listening_results(spark, f"{out}/live")
    )


def test_upload_backlog_includes_hidden_folders_and_preserves_precision(
    spark, tmp_path, out
):
    content = '[{"exact": 1700000000000.123456789, "huge": 1e999}]'
    paths = [
        f"{folder}/Streaming_History_Audio_0.json"
        for folder in (".cy", "_dj_bob", "ann")
    ]
    uploads_dir = write_files(tmp_path / "uploads", dict.fromkeys(paths, content))
    topic = FolderTopic(f"{out}/topic")
    with settings(spark, {BATCH_BYTES_SETTING: "10"}):
        history.ingest_history(spark, uploads_dir, topic, out).awaitTermination()
    published = rows(topic.read(spark, history.HEADERS_SCHEMA), "file_path", "payload")
    expected_event = {
        "exact": Decimal("1700000000000.123456789"),
        "huge": Decimal("1e999"),
    }
    actual = {
        path: json.loads(payload, parse_float=Decimal) for path, payload in published
    }
    assert actual == dict.fromkeys(paths, expected_event)
    assert len(Folder(spark, topic.path).subfolders()) > 1


def test_small_batch_rewrites_only_affected_buckets(spark, tmp_path, out):
    def run_batch(part, numbers):
        events = [
            {ARTIST_FIELD: str(number), "ms_played": number} for number in numbers
        ]
        payloads = [{"payload": json.dumps(event)} for event in events]
        write_table(tmp_path, "play_messages", payloads, f"{part}.parquet")
        stream = stream_table(spark, str(tmp_path), "play_messages")
        plays.follow_listening(stream, out).awaitTermination()
        return set(Path(out).glob("tallies/bucket=*/*.parquet"))

    files_before = run_batch(0, range(2_000))
    files_after = run_batch(1, range(1_500, 1_510))
    # At most one bucket is rewritten per artist, plus one for the platform and one for the totals.
    assert 0 < len(files_before - files_after) <= 12 and len(files_before) > 100
    results = plays.read_listening_results(spark, out)
    assert not any("/tallies/" in path for path in results.inputFiles())
    assert (
        results.filter("section = 'top_artists' AND rank = 1").first().label == "1509"
    )


def test_deduplication_does_not_scan_stored_plays(spark, tmp_path, out):
    with recorded_plans(spark) as plans:
        for part in range(2):
            write_table(
                tmp_path,
                "plays",
                [{"ts": ""}, {}, {"ms_played": part}],
                f"{part}.parquet",
            )
            stream = stream_table(spark, str(tmp_path), "plays")
            plays.follow_distinct_plays(stream, out).awaitTermination()
    assert sum(plan.count("FileScan") for plan in plans) == 2
    assert plays.distinct_plays(spark, out).count() == 4


def test_new_plays_are_written_without_caching_or_counting(spark, odd_dir, out):
    with recorded_plans(spark) as plans:
        plays.follow_distinct_plays(
            stream_table(spark, odd_dir, "plays"), out
        ).awaitTermination()
    assert not any("InMemoryTableScan" in plan or "Aggregate" in plan for plan in plans)
    assert sum("Scan ExistingRDD" in plan for plan in plans) == 1


def test_distinct_plays_are_unchanged_by_replayed_empty_and_duplicate_uploads(
    spark, tmp_path, out
):
    def run_batch(part, events):
        write_table(tmp_path, "plays", events, f"{part}.parquet")
        stream = stream_table(spark, str(tmp_path), "plays")
        plays.follow_distinct_plays(stream, out).awaitTermination()
        return rows(plays.distinct_plays(spark, out), "ts", "username")

    # Synthetic data: empty and null strings, a repeated seq, and a duplicate with a different seq.
    records = [{"seq": 1, "ts": ""}, {"seq": 1, "username": ""}, {"seq": 2}, {"seq": 3}]
    expected = [("", None), (None, ""), (None, None)]
    assert run_batch(0, []) == []
    with stopping_after(plays, "write_batch"):
        run_batch(1, records)
    assert run_batch(2, records) == expected
    assert run_batch(3, []) == expected
    assert run_batch(4, [*records, {"ts": "", "username": ""}]) == [("", ""), *expected]
