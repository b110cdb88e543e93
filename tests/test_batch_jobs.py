"""Test the outputs, failure recovery and idempotency of the multi-step batch jobs."""

import json
from datetime import datetime
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError

from tests.support import create_catalog, create_df, rows, settings, stopping_after
from tonearm import schemas
from tonearm.plans import listening, queries, reporting, requests, scratch
from tonearm.sources.database import (
    CONNECTIONS_SETTING,
    TRANSACTION_ROWS_SETTING,
    UNIQUE_NAMES_SETTING,
    Database,
)
from tonearm.sources.tables import read_table, read_tables


def read_json_records(folder: Path) -> list[dict]:
    parts = (path.read_bytes() for path in folder.glob("*.json"))
    return [json.loads(line) for part in parts for line in part.splitlines()]


def test_insert_failure_rolls_back_only_the_failing_transaction(spark):
    conf = {
        CONNECTIONS_SETTING: "2",
        TRANSACTION_ROWS_SETTING: "3",
        UNIQUE_NAMES_SETTING: "true",
    }
    with settings(spark, conf):
        database = scratch.get_database(spark)
    database.create_tables()
    artists = [(artist_id, f"name {artist_id % 12}") for artist_id in range(13)]
    with pytest.raises(Py4JJavaError, match="unique"):
        database.insert("artists", create_df(spark, schemas.ARTISTS, artists))
    assert rows(database.table("artists")) == artists[:12]


def test_load_requests_partitions_by_event_date_and_is_idempotent(spark, tmp_path):
    # The log lines are synthetic.
    line = (
        '192.0.2.1 - - [02/Mar/2025:00:30:00 +0100] "GET /%20 HTTP/1.1" 200 12 "-" "A"'
    )
    lines_df = create_df(spark, "line string", zip([line, line, f"{line} ", ""]))
    output_dir = str(tmp_path)
    requests.load_requests(lines_df, "archive", output_dir)
    with stopping_after(requests, "replace_partitions"):
        requests.load_requests(lines_df, "live", output_dir)
    requests.load_requests(lines_df, "live", output_dir)
    event_time = datetime(2025, 3, 1, 23, 30)
    request_fields = ("192.0.2.1", None, "GET", "/%20", "HTTP/1.1", 200, 12)
    sources = ["archive", "archive", "live", "live"]
    expected = [
        (event_time.date(), event_time, source, *request_fields, None, "A")
        for source in sources
    ]
    assert rows(requests.read_requests(spark, output_dir)) == expected
    assert rows(spark.read.parquet(f"{output_dir}/rejects/*"), "source") == list(
        zip(sources)
    )


def test_mysql_ddl_uses_plain_varchar_columns(spark):
    ddl = Database(spark, "jdbc:mysql://database.example/music").definition(
        "tracks", "`"
    )
    assert "`track_id` VARCHAR(62) NOT NULL, `track_name` VARCHAR(500)," in ddl
    assert ddl.endswith("FOREIGN KEY (`genre_id`) REFERENCES genres (`genre_id`))")


def test_running_a_named_report_overwrites_its_table(spark, odd_dir, tmp_path):
    tracks_df, genres_df = read_tables(spark, odd_dir, "tracks", "genres")
    for input_df in (tracks_df, tracks_df.limit(7)):
        report_df = reporting.run_reports(input_df, genres_df, str(tmp_path), ["Q9"])[
            "Q9"
        ]
    assert sum(count for _, count in rows(report_df)) == 7
    with pytest.raises(ValueError, match="Q11"):
        reporting.run_reports(tracks_df, genres_df, str(tmp_path), ["Q1", "Q11"])
    assert [path.name for path in tmp_path.iterdir()] == ["Q9"]


def test_publish_home_page_writes_three_json_exports(spark, tmp_path):
    track = {"id": 1, "genre_id": 1, "energy": 0.5}
    catalog = create_catalog(spark, genres=[(1, "pop")], tracks=[track])
    for _ in range(2):
        reporting.publish_home_page(catalog, str(tmp_path))
    exports = {path.name: read_json_records(path) for path in tmp_path.iterdir()}
    assert {
        name: [list(r.values()) for r in records] for name, records in exports.items()
    } == {
        "top_tracks": [[1, None, 0, "0.50", "0.00"]],
        "genre_profile": [[1, "pop", None, 0.5, None]],
        "totals": [[1, 0, 1]],
    }


def test_replayed_plays_round_trip(spark, odd_dir):
    published_df = queries.play_topic_publish(spark, odd_dir)
    plays = rows(read_table(spark, odd_dir, "plays"))
    assert rows(published_df.drop("payload")) == plays
    payloads = [
        json.loads(payload) for _, payload in rows(published_df, "seq", "payload")
    ]
    assert payloads == [dict(zip(schemas.PLAY_EVENT.names, play[1:])) for play in plays]


@pytest.mark.parametrize(
    "job", [listening.decode_topic, listening.export_listening_report]
)
def test_undecodable_messages_are_quarantined_with_partition_and_offset(
    spark, tmp_path, job
):
    # The malformed payloads are synthetic.
    messages = [(0, 3, "{}"), (1, 3, '{"ts": "cu'), (7, 4, None)]
    job(create_df(spark, schemas.MESSAGES, messages), str(tmp_path))
    rejects_df = spark.read.parquet(str(tmp_path / "rejects"))
    assert rows(rejects_df) == [(3, 1, '{"ts": "cu'), (4, 7, None)]
