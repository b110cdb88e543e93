"""Tests for reading and writing files, topics and temporary storage. All file data is synthetic."""

from datetime import UTC, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from tests.files import build_delivery_csv, write_files
from tests.support import create_catalog, create_df, rows, settings
from tonearm import schemas, workspace
from tonearm.catalog.cleaning import clean_delivery, parse_legacy_lines
from tonearm.listening.history import file_counts
from tonearm.plans.reporting import refresh_warehouse
from tonearm.plans.scratch import create_temp_topic, create_temp_warehouse
from tonearm.sources import topics
from tonearm.sources.delivery import read_delivery
from tonearm.sources.history import read_history_files
from tonearm.sources.log_archive import stream_log_lines
from tonearm.sources.tables import append_rows
from tonearm.sources.warehouse import TABLE_SCHEMAS, read_tsv
from tonearm.streaming.batches import start_foreach_batch

EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        "null",
        "\\N",
        " a ",
        "a\tb",
        "a\nb",
        "a\r\nb",
        "\r",
        '"',
        '""',
        '"a"',
        'a\\"\t',
    ),
    *("\\", "#x", "\x00", '\x00"', "\ufeffa", "🌙\u2028", '"\t"'),
]


def test_delivery_is_read_by_column_name_and_numbered_across_files(spark, tmp_path):
    first = [
        {"id": 7, "track_name": '"Hi", she\nsaid \\', "popularity": "12.7"},
        {"id": "x"},
    ]
    second = [{"id": " 3", "track_name": "N/A", "popularity": "NaN"}]
    write_files(
        tmp_path,
        {"b.csv": build_delivery_csv(second), "a.csv": build_delivery_csv(first)},
    )
    cleaned_df = clean_delivery(read_delivery(spark, str(tmp_path)))
    assert rows(cleaned_df, "line_no", "id", "track_name", "popularity") == [
        (1, 7, '"Hi", she\nsaid \\', 12),
        (2, None, None, None),
        (3, 3, None, None),
    ]


def test_late_arriving_file_does_not_change_line_numbers(spark, tmp_path):
    raw_df = read_delivery(
        spark, write_files(tmp_path, {"b.csv": build_delivery_csv([{"id": 7}])})
    )
    write_files(tmp_path, {"a.csv": build_delivery_csv([{"id": 8}])})
    assert rows(raw_df, "line_no", "id") == [(1, 7)]


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_embedded_newlines_are_preserved_for_any_line_ending(spark, tmp_path, ending):
    titles = ["a\r\nb", "a\nb", "a\rb"]
    records = [
        {"id": n, "track_name": title, "valence": "1"} for n, title in enumerate(titles)
    ]
    raw_df = read_delivery(
        spark, write_files(tmp_path, {"a.csv": build_delivery_csv(records, ending)})
    )
    assert rows(raw_df, "id", "track_name", "valence") == [
        tuple(r.values()) for r in records
    ]


@pytest.mark.parametrize("split_bytes", [3, 50, 10_000])
def test_single_delivery_file_is_split_across_partitions(spark, tmp_path, split_bytes):
    embedded_csv = build_delivery_csv([{"id": 1, "track_name": "inner"}] * 3)
    titles = [text for text in EDGE_CASE_TEXTS if text] + [
        embedded_csv,
        "\n\n",
        "12 inch",
    ]
    records = [{"id": n, "track_name": title} for n, title in enumerate(titles)]
    text = build_delivery_csv(records, "\r\n")
    write_files(tmp_path, {"a.csv": "\ufeff" + text.replace("12 inch", '12"') + "\n"})
    raw_df = read_delivery(spark, str(tmp_path / "a.csv"), split_bytes)
    expected = [(n + 1, n, title) for n, title in enumerate([*titles[:-1], '12"'])]
    assert rows(raw_df, "line_no", "id", "track_name") == expected
    partition_ids = set(rows(raw_df.selectExpr("spark_partition_id()")))
    assert (len(partition_ids) > 1) == (split_bytes < len(text))


@pytest.mark.parametrize(
    ("second", "message"), [("x,y\n", "another header"), ('"x', "quoted")]
)
def test_mismatched_header_or_truncated_file_raises(spark, tmp_path, second, message):
    write_files(tmp_path, {"a.csv": build_delivery_csv([]), "b.csv": second})
    with pytest.raises(PythonException, match=message):
        read_delivery(spark, str(tmp_path)).collect()


def test_delivery_with_missing_column_raises(spark, tmp_path):
    write_files(tmp_path, {"a.csv": build_delivery_csv([]).replace("tempo", "speed")})
    with pytest.raises(ValueError, match="tempo"):
        read_delivery(spark, str(tmp_path))


def test_warehouse_refresh_is_lossless_and_overwrites_previous_data(spark):
    floats = [1e-45, 3.4e38, -0.1, None]
    tracks = [
        {
            "id": key,
            "track_id": text or "",
            "track_name": text,
            "acousticness": floats[key % 4],
        }
        for key, text in enumerate(EDGE_CASE_TEXTS)
    ]
    catalog = create_catalog(spark, tracks=tracks, artists=enumerate(EDGE_CASE_TEXTS))
    warehouse = create_temp_warehouse(spark)
    refresh_warehouse(
        create_catalog(spark, tracks=tracks[:2], genres=[(1, "old")]), warehouse
    )
    assert warehouse.table("genres").count() == 1

    refresh_warehouse(catalog, warehouse)
    assert rows(warehouse.table("tracks"), *schemas.TRACKS.names) == rows(
        catalog.tracks
    )
    assert rows(spark.sql(f"SELECT * FROM {warehouse.database}.artists")) == rows(
        catalog.artists
    )
    assert read_tsv(
        spark, f"{warehouse.location}/genres", TABLE_SCHEMAS["genres"]
    ).isEmpty()
    assert warehouse.table("tracks").columns == sorted(schemas.TRACKS.names)


def test_legacy_lines_are_parsed_by_position(spark, tmp_path):
    full_line = "\t".join(
        ["0.5", '"open', "null", " 7 ", "\\N", "TRUE", *["1"] * 12, "\\N", "1e1"]
    )
    write_files(
        tmp_path,
        {"part 0.tsv": f"{full_line}\n{full_line}\textra\n\n0.25\tnull\t\t1.5\n"},
    )
    warehouse = create_temp_warehouse(spark)
    warehouse.create()
    tracks = parse_legacy_lines(warehouse.attach_lines("legacy", str(tmp_path)))
    columns = (
        "field_count",
        "acousticness",
        "album_name",
        "duration_ms",
        "explicit",
        "track_name",
    )
    assert rows(tracks, *columns, "file_name") == [
        (1, None, None, None, None, None, "part 0.tsv"),
        (4, 0.25, "null", None, None, None, "part 0.tsv"),
        (20, 0.5, '"open', 7, True, None, "part 0.tsv"),
        (21, 0.5, '"open', 7, True, None, "part 0.tsv"),
    ]


def test_registering_existing_table_at_different_location_raises(spark, tmp_path):
    warehouse = create_temp_warehouse(spark)
    warehouse.create()
    for _ in range(2):
        warehouse.attach_lines("legacy", write_files(tmp_path / "first é", {"a": ""}))
    with pytest.raises(ValueError, match="already"):
        warehouse.attach_lines("legacy", write_files(tmp_path / "second", {"a": ""}))


def test_history_files_are_matched_by_name_including_empty_files(spark, tmp_path):
    contents = ['[{"ts": null}, 1, "two"]', "[]", "", '[{"ts": "cut', "{}", b'["\xff"]']
    files = {
        f"a b/Streaming_History_Audio_{n}.json": text for n, text in enumerate(contents)
    }
    uploads_dir = write_files(
        tmp_path / "up [1]+%41", {**files, "a b/Video.json": "[1]"}
    )
    counts = file_counts(read_history_files(spark, uploads_dir))
    assert rows(counts, "file_path", "events") == list(
        zip(files, [3, 0, None, None, None, None])
    )


def test_history_files_are_read_from_hidden_folders(spark, tmp_path):
    paths = [
        f"{folder}/Streaming_History_Audio_0.json"
        for folder in (".cy", "_dj_bob", "a/_x/.y")
    ]
    uploads_dir = write_files(tmp_path, dict.fromkeys(paths, "[1]"))
    assert rows(
        file_counts(read_history_files(spark, uploads_dir)), "file_path"
    ) == list(zip(paths))


def test_folder_without_history_files_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_history_files(
            spark, write_files(tmp_path, {"streaming_history_audio_0.json": "[]"})
        )


def test_folder_topic_publish_is_ordered_and_idempotent(spark):
    topic = create_temp_topic(spark)
    for batch_name, payloads in (("b", "xy"), ("a", "z"), ("a", "z")):
        topic.publish(
            create_df(spark, "payload string", zip(payloads)).coalesce(1), batch_name
        )
    messages = rows(topic.read(spark), "msg_offset", "payload")
    assert [payload for _, payload in messages] == list("xyz")


def test_read_tail_uses_explicit_offsets_and_handles_gaps(spark):
    topic = create_temp_topic(spark)
    assert topics.read_tail(spark, topic, 3).collect() == []
    for batch_name, payloads in (("a", "abcdefgh"), ("b", "xy")):
        topic.publish(
            create_df(spark, "payload string", zip(payloads)).coalesce(1), batch_name
        )
    assert rows(topics.read_tail(spark, topic, 2), "payload") == list(zip("xy"))
    assert set(rows(topics.read_tail(spark, topic, 4), "payload")) >= set(zip("ghxy"))
    assert topics.KafkaTopic("a:1", "plays").assignment({3: range(90, 100)}) == {
        "kafka.bootstrap.servers": "a:1",
        "assign": '{"plays": [3]}',
        "startingOffsets": '{"plays": {"3": 90}}',
        "endingOffsets": '{"plays": {"3": 100}}',
    }


def test_kafka_records_round_trip_payload_and_headers(spark):
    messages = create_df(
        spark, "payload string, seq bigint", [('{"é": 1}', 5), (None, None)]
    )
    records = topics.to_kafka_records(messages)
    assert dict(records.dtypes) == {
        "value": "binary",
        "headers": "array<struct<key:string,value:binary>>",
    }
    received = records.selectExpr("*", "3 AS partition", "9L AS offset")
    decoded = topics.from_kafka_records(
        received, schemas.select_fields(schemas.PLAYS, ["seq"])
    )
    assert rows(decoded) == [(9, 3, '{"é": 1}', 5), (9, 3, None, None)]


def test_open_topic_parses_uri():
    assert topics.open_topic("kafka://a:1,b:2/plays") == topics.KafkaTopic(
        "a:1,b:2", "plays"
    )
    assert topics.open_topic("/topics/plays") == topics.FolderTopic("/topics/plays")
    with pytest.raises(ValueError):
        topics.open_topic("kafka://a:1")


def test_log_lines_are_timestamped_in_utc(spark, tmp_path):
    collected = []
    lines = stream_log_lines(
        spark, write_files(tmp_path / "logs", {"access.log.1": "a\n\n"})
    )
    query = start_foreach_batch(
        lines, str(tmp_path), lambda batch, _: collected.extend(rows(batch)), None
    )
    query.awaitTermination()
    assert [line for _, line in collected] == ["", "a"]
    assert abs(datetime.now(UTC) - collected[0][0].replace(tzinfo=UTC)) < timedelta(
        minutes=10
    )


def test_append_ignores_uncommitted_files_from_failed_write(spark, tmp_path):
    spark.range(5).write.parquet(
        str(tmp_path / "_temporary/0/task_202501010000_0001_m_000000")
    )
    append_rows(spark.range(5), str(tmp_path))
    assert spark.read.parquet(str(tmp_path)).count() == 5


def test_temp_tables_use_checkpoint_dir_and_cleanup_preserves_other_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(workspace, "_used_run_folders", set())
    monkeypatch.setattr(workspace, "_used_databases", set())
    write_files(tmp_path, {"theirs/keep.txt": "not ours"})
    allow_core_confs = {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    with settings(spark, allow_core_confs), settings(
        spark, {"spark.checkpoint.dir": str(tmp_path)}
    ):
        materialized_df = workspace.materialize(spark.range(3), "numbers")
        assert all(str(tmp_path) in path for path in materialized_df.inputFiles())
        warehouse = create_temp_warehouse(spark)
        warehouse.create()
        warehouse.attach_lines("theirs", str(tmp_path / "theirs"))
        workspace.cleanup_workspace(spark)
    assert not spark.catalog.databaseExists(warehouse.database)
    assert [path.name for path in tmp_path.rglob("*")] == ["theirs", "keep.txt"]


def test_materialize_and_cleanup_deletes_only_intermediate_tables(spark):
    existing_df = workspace.materialize(spark.range(3), "earlier")
    intermediate_paths = []

    def build():
        doubled_df = workspace.materialize(
            existing_df.selectExpr("2 * id AS id"), "doubled"
        )
        intermediate_paths.extend(Path.from_uri(uri) for uri in doubled_df.inputFiles())
        return doubled_df

    assert rows(workspace.materialize_and_cleanup(spark, build, "result")) == [
        (0,),
        (2,),
        (4,),
    ]
    assert intermediate_paths and not any(path.exists() for path in intermediate_paths)
    assert existing_df.count() == 3


def test_cluster_requires_shared_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(workspace, "is_local", lambda session: False)
    monkeypatch.setattr(workspace, "SHARED_FOLDER_SETTING", "spark.unset")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(RuntimeError, match="all executors share"):
        workspace.new_temp_path(spark, "anything")
