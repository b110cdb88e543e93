"""Tests for listing, previewing and compacting the log archive. All log lines are synthetic."""

import os
from collections import Counter

import pytest

from tests.files import write_files
from tests.support import rows
from tonearm.plans import logs
from tonearm.sources.log_archive import LogArchive
from tonearm.traffic.archive import previews

LOG_LINE = '192.0.2.1 - - [01/Mar/2025:10:00:00 +0000] "GET /a HTTP/1.1" 304 0 "-" "-"'


def test_listing_returns_latest_five_days_including_empty_files(spark, tmp_path):
    files = {f"2025-03-0{day}/a.log": "x" * 1024 * day for day in range(1, 6)}
    files |= {"log_date=2025-03-06/b.log.tmp": "", "log_date=2025-03-06/B.log": "é"}
    archive = LogArchive(spark, write_files(tmp_path / "archive", files))
    listing = rows(logs.export_listing(archive, str(tmp_path)))
    assert listing[0] == ("2025-03-02", "a.log", 5, 1, 2048, "2.0 KB")
    assert listing[4:] == [
        ("2025-03-06", "B.log", 1, 1, 2, "2 B"),
        ("2025-03-06", "b.log.tmp", 1, 2, 0, "0 B"),
    ]


def test_monitor_parses_first_file_of_latest_day(spark, tmp_path):
    files = {
        "2025-03-01/a": "x",
        "2025-03-02/b*": f"\n{LOG_LINE}\ngarbled\n",
        "2025-03-02/bb": "y",
    }
    archive = LogArchive(spark, write_files(tmp_path / "archive", files))
    feed = logs.export_monitor_feed(archive, str(tmp_path))
    assert rows(feed, "position", "parsed", "request", "status", "is_ok") == [
        (1, True, "GET /a", "304", False),
        (2, False, None, None, None),
    ]


def test_preview_ends_at_byte_limit_or_end_of_file(spark, tmp_path):
    files = LogArchive(
        spark, write_files(tmp_path, {"2025-03-01/a": "1\n2\n\n4🌙\n5\n"})
    ).files()
    assert rows(previews(files, 9, 3), "position", "line") == [
        (1, "2"),
        (2, ""),
        (3, "4\ufffd"),
    ]
    assert rows(previews(files, None, 2), "position", "line") == [(1, "4🌙"), (2, "5")]


def test_compaction_is_lossless_and_idempotent(spark, tmp_path):
    def count_lines(root):
        contents = (
            (path.parent.name[-10:], path.read_bytes())
            for path in root.glob("*/[!._]*")
        )
        return Counter(
            (day, line)
            for day, content in contents
            if content
            for line in content.removesuffix(b"\n").split(b"\n")
        )

    files = {f"2025-03-01/{i}.log": f"{LOG_LINE}\n" * i for i in range(25)}
    files["2025-03-02/a.tmp"] = b"\xef\xbb\xbfa\r\n\n\xff\xfe\nunfinished"
    files["2025-03-03/empty"] = ""
    source = LogArchive(spark, write_files(tmp_path / "source", files), split_bytes=500)
    target = LogArchive(spark, str(tmp_path / "target"), max_file_bytes=4000)
    logs.compact_archive(source, target)
    assert rows(logs.compact_archive(source, target, ["2025-03-02", "2025-03-03"])) == [
        ("2025-03-02", 1, 4, 4, 21, 1),
        ("2025-03-03", 1, 0, 0, 0, 0),
    ]
    assert count_lines(tmp_path / "target") == count_lines(tmp_path / "source")
    sizes = [path.stat().st_size for path in tmp_path.glob("target/*01/part-*")]
    assert len(sizes) == 6 and max(sizes) <= 4000


@pytest.mark.parametrize("split_bytes", [1, 7, 10_000])
def test_lines_are_independent_of_split_size(spark, tmp_path, split_bytes):
    lines = [
        b"\xef\xbb\xbfmarked",
        b"",
        b"crlf\r",
        b"\xff",
        b"x" * 40,
        b"",
        b"unfinished",
    ]
    root = write_files(tmp_path, {"2025-03-01/a": b"\n".join(lines)})
    actual = (
        LogArchive(spark, root, split_bytes=split_bytes)
        .lines()
        .selectExpr("binary(line)")
    )
    assert rows(actual) == sorted(zip(lines))


def test_preview_reads_only_start_of_large_file(spark, tmp_path):
    root = write_files(tmp_path, {"2025-03-01/a": "x\n" * 2048})
    # Extend it as a sparse file: no extra disk space, but too large for a Spark binary value.
    os.truncate(tmp_path / "2025-03-01/a", 3 * 1024**3)
    assert rows(previews(LogArchive(spark, root).files()), "line") == [("x",)] * 20


def test_compaction_rejects_same_source_and_target(spark, tmp_path):
    with pytest.raises(ValueError, match="apart"):
        logs.compact_archive(
            LogArchive(spark, str(tmp_path)), LogArchive(spark, f"file:{tmp_path}/")
        )
