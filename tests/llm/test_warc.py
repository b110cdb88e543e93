"""Test writing and reading WARC archives. All pages and corrupt files are synthetic."""

import gzip
import hashlib
import random
import re
import time

import pyarrow as pa
import pytest

from tests.llm.corpus import with_conflicting_columns
from tests.support import LARGE_DATA_CONF, assert_matches_sql, create_df, rows, settings
from tonearm.llm import duckdb_sql, queries
from tonearm.llm.warc import build_page_index, read_records, write_pages
from tonearm.llm.warc_records import ArchiveRange

PAGES_SCHEMA = "page_id long, url string, html string"


def record(block: bytes) -> bytes:
    header = b"WARC/1.0\r\nWARC-Type: resource\r\nNote: folded\r\n  line\r\nContent-Length: %d"
    return header % len(block) + b"\r\n\r\n" + block + b"\r\n\r\n"


def stored(content: bytes) -> bytes:
    """Wrap the content in an uncompressed gzip member, so its bytes appear verbatim."""
    return gzip.compress(content, compresslevel=0)


@pytest.mark.parametrize("gzip_level", [None, 1])
def test_round_trip_with_revisits_and_edge_case_pages(spark, tmp_path, gzip_level):
    large_html = "é" * 500
    small_html = "x" * 999
    embedded_records = record(b"decoy").decode() * 2_000
    pages = [(n, f"http://example.com/{n}", large_html) for n in range(20)]
    pages += [
        (19, "http://example.com/19", large_html),
        (3, None, large_html),
        (None, None, large_html),
    ]
    pages += [(20, "a\r\nWARC-Type: revisit", small_html), (21, "", small_html)]
    pages += [(22, None, None), (23, "b", embedded_records)]
    archive_dir = f"{tmp_path}/a folder [1] 100%"
    with settings(spark, LARGE_DATA_CONF):
        pages_df = with_conflicting_columns(
            create_df(spark, PAGES_SCHEMA, pages), "text", "original", "digest"
        )
        assert write_pages(pages_df, archive_dir, gzip_level=gzip_level) == len(pages)
        records_df = read_records(spark, archive_dir, split_bytes=30_000)
        actual = rows(build_page_index(records_df).drop("url"))

    def build_expected_row(page_id, html):
        payload = (html or "").encode()
        is_revisit = html == large_html and page_id not in (19, None)
        type_and_original_id = ("revisit", 19) if is_revisit else ("response", None)
        return (
            page_id,
            len(payload),
            hashlib.sha1(payload).hexdigest(),
            *type_and_original_id,
        )

    assert sorted(actual, key=str) == sorted(
        (build_expected_row(n, html) for n, _, html in pages), key=str
    )
    payloads = {bytes(row.payload) for row in records_df.collect()}
    assert payloads == {
        b"",
        large_html.encode(),
        small_html.encode(),
        embedded_records.encode(),
    }


@pytest.mark.parametrize("wrap", [bytes, stored], ids=["plain", "gzip"])
def test_archives_nested_in_payloads_are_not_parsed_as_records(spark, tmp_path, wrap):
    nested_archive = b"".join(wrap(record(b"inner %d" % n)) for n in range(8))
    # In the second block, the last nested record ends at the same offset as the enclosing record.
    blocks = [
        nested_archive,
        nested_archive[:-4],
        b"",
        b"WARC/1.0\r\n" * 30,
        bytes(range(256)),
        nested_archive,
    ]
    records = [wrap(record(block)) for block in blocks]
    (tmp_path / "crawl.warc").write_bytes(b"".join(records))
    (tmp_path / "empty.warc").touch()
    actual = (
        read_records(spark, str(tmp_path), split_bytes=101).orderBy("offset").collect()
    )
    assert [row.payload for row in actual] == blocks
    assert [row.offset for row in actual] == [
        len(b"".join(records[:n])) for n in range(6)
    ]
    assert {row.fields["note"] for row in actual} == {"folded line"}


def candidates(archive: bytes) -> dict[int, int]:
    return dict(ArchiveRange(pa.BufferReader(archive), 0, len(archive)).candidates())


def reference_candidates(archive: bytes):
    for version_match in re.finditer(rb"WARC/1\.0\r\n", archive):
        header, _, rest = archive[version_match.start() :].partition(b"\r\n\r\n")
        length_match = re.search(rb"\r\nContent-Length: (\d+)\r\n", header + b"\r\n")
        if length_match and rest[int(length_match[1]) :].startswith(b"\r\n\r\n"):
            yield version_match.start(), len(archive) - len(rest) + int(
                length_match[1]
            ) + 4


def test_overlapping_candidates_match_brute_force():
    rng, candidate_count = random.Random(1), 0
    length_headers = [b"Content-Length: %d\r\n" % n for n in (0, 1, 2)]
    fragments = [*[b"WARC/1.0\r\n"] * 2, *[b"\r\n"] * 4, b"x", *length_headers]
    for _ in range(3_000):
        archive = b"".join(rng.choices(fragments, k=40))
        assert candidates(archive) == (expected := dict(reference_candidates(archive)))
        candidate_count += len(expected)
    assert candidate_count > 500


@pytest.mark.parametrize(
    "unit", [b"WARC/1.0\r\na: ", b"WARC/1.0\r\nContent-Length: 1\r\n"]
)
def test_payload_with_repeated_magic_bytes_scans_in_linear_time(unit):
    archive = record(unit * 100_000)
    start_time = time.process_time()
    assert candidates(archive) == {0: len(archive)}
    assert time.process_time() - start_time < 3


def test_truncated_archive_raises_in_strict_mode(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(record(b"whole") + record(b"cut off")[:-6])
    with pytest.raises(ValueError, match=f"cut.warc .* byte {len(record(b'whole'))}"):
        read_records(spark, str(tmp_path))
    assert rows(read_records(spark, str(tmp_path), strict=False), "payload") == [
        (b"whole",)
    ]
    with pytest.raises(FileExistsError):
        write_pages(create_df(spark, PAGES_SCHEMA, []), str(tmp_path))


def test_handles_empty_input(spark, tmp_path):
    assert write_pages(create_df(spark, PAGES_SCHEMA, []), str(tmp_path)) == 0
    assert build_page_index(read_records(spark, str(tmp_path))).collect() == []


def test_query_matches_sql(spark, sample_dir):
    result_df = queries.archive_round_trip(spark, sample_dir)
    assert_matches_sql(result_df, duckdb_sql.ARCHIVE_ROUND_TRIP, sample_dir)
