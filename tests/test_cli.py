"""Test the CLI commands end to end, chained as a user would run them. All inputs are synthetic."""

import pytest

from tests.files import build_delivery_csv, write_files
from tonearm import cli

LOG_LINE = (
    '192.0.2.1 - - [01/Mar/2025:10:04:00 +0000] "GET /down HTTP/1.1" 503 0 "-" "-"\n'
)


@pytest.fixture
def tonearm(spark, tmp_path, capsys):
    """Provide a command runner that expands ``@`` to the temp directory and returns stdout."""

    def run(command: str) -> str:
        argv = [arg.replace("@", f"{tmp_path}/") for arg in command.split()]
        cli.run(spark, cli.build_parser().parse_args(argv))
        return capsys.readouterr().out

    return run


def test_delivery_pipeline_produces_reports_and_artist_pages(tonearm, tmp_path):
    track = {
        "id": 1,
        "artists": "Zoë; Bo",
        "track_name": "Rain",
        "track_genre": "polka",
    }
    write_files(tmp_path, {"tracks.csv": build_delivery_csv([track])})
    assert "track_genre" in tonearm("audit-delivery @tracks.csv")
    assert "polka" in tonearm(
        "delivery-to-report @tracks.csv @catalog @warehouse @reports"
    )
    assert "Zoë" in tonearm("search @catalog ZOE")
    assert "Rain" in tonearm("artist @catalog bo")
    assert "long (>5min)" in tonearm("run-reports @catalog @reports --names Q9")
    assert "1 track" in tonearm("query artist_cards @catalog --out @reports")
    assert {path.name for path in (tmp_path / "reports").iterdir()} == {
        "Q3",
        "Q9",
        "artist_cards",
    }


def test_history_pipeline_produces_listening_report(tonearm, tmp_path):
    history = '[{"master_metadata_track_name": "Rain", "platform": "speaker"}]'
    write_files(tmp_path, {"uploads/ann/Streaming_History_Audio_0.json": history})
    tonearm("ingest-history @uploads @topic @ingest")
    assert "speaker" in tonearm("listening-report @topic @out")
    assert "Rain" in tonearm("latest-plays @topic @out")
    tonearm("follow-listening @topic @live")
    assert any(
        "speaker" in part.read_text() for part in tmp_path.glob("live/report/*.json")
    )


def test_log_pipeline_archives_compacts_and_monitors_rotated_logs(tonearm, tmp_path):
    write_files(tmp_path, {"logs/access.log.1": LOG_LINE})
    tonearm("archive-logs @logs @archive @archiver")
    tonearm("compact-logs @archive @compacted")
    assert "GET /down" in tonearm("monitor-logs @compacted @monitor")
    assert "2025-03-01 10:00:00" in tonearm("follow-error-rates @logs @errors")


@pytest.mark.parametrize(
    ("command", "written"),
    [
        ("home-page {data} @out", "totals"),
        ("upsert-popularity @tracks.csv {data} @out", "popularity"),
        (
            "scan-legacy-export @export @warehouse @out --warehouse-name old",
            "legacy_tracks",
        ),
        ("count-history @uploads @out", "file_counts"),
        ("preview-logs @archive @out --days 2025-03-01", "previews"),
        ("replay-plays {data} @out", "replay"),
        ("decode-topic {data}/play_messages.parquet @out", "rejects"),
        ("publish-usage {data} @out/topic @out", "topic"),
        ("follow-distinct-plays {data} @out", "plays"),
        ("follow-genre-days {data} @out", "genre_days"),
        ("follow-sessions {data} @out", "sessions"),
        ("follow-trending {data} @out", "rankings"),
    ],
)
def test_command_writes_output_table(tonearm, tmp_path, odd_dir, command, written):
    inputs = {
        "tracks.csv": build_delivery_csv([{"id": 1, "popularity": 5}]),
        "export/part-0": "0.5\tAlbum\n",
        "uploads/Streaming_History_Audio_0.json": "[]",
        "archive/2025-03-01/access.1.log": LOG_LINE,
    }
    write_files(tmp_path, inputs)
    tonearm(command.format(data=odd_dir))
    assert list((tmp_path / "out" / written).rglob("part-*"))


@pytest.mark.parametrize(
    ("arguments", "status"), [("query --help", 0), ("query nothing here", 2)]
)
def test_usage_lists_available_queries(capsys, arguments, status):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(arguments.split())
    assert exc_info.value.code == status
    assert "genre_profile" in "".join(capsys.readouterr())
