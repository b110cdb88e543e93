"""Split CSV files across tasks, with support for multiline quoted fields.

A task can't know whether its split starts inside a quoted field, so it parses the split under both
assumptions and reports the end offset of the last record for each. A sequential pass over these
small reports resolves the quote state and yields record-aligned byte ranges with their row offsets.
"""

import re
import sys
from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyspark import cloudpickle

from tonearm.sources.task_files import find_next_line_offset, open_file

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A quote is special only at the start of a field.
_FIELD_PATTERN = rb'(?:"(?:[^"]++|"")*+"|(?!"))[^,\n]*+'
_RECORD_PATTERN = re.compile(
    rb'[^"\n]*+\n|%b(?:,%b)*+(?:\n|\Z)' % (_FIELD_PATTERN, _FIELD_PATTERN)
)
_BYTE_ORDER_MARK = "\ufeff".encode()
_RECORDS_PER_BATCH = 10_000


def extract_header(file_head: bytes) -> bytes:
    """Return the first non-empty record from a file's leading bytes."""
    records = _iter_records(file_head.removeprefix(_BYTE_ORDER_MARK))
    return next((record for record, _ in records if record), b"")


def report_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield two reports per split, assuming it starts outside or ``inside`` a quoted field.

    ``records`` counts the records ending in the split; ``last_end`` is the last one's end offset.
    """
    for split in (row for batch in batches for row in batch.to_pylist()):
        with open_file(split["location"]) as file:
            start, end = (
                find_next_line_offset(file, split[bound]) for bound in ("start", "end")
            )
            data = file.read_at(end - start, start) if start < end else b""
        without_bom = data if start else data.removeprefix(_BYTE_ORDER_MARK)
        for in_quotes, content in (
            ((False, without_bom), (True, b'"' + data)) if data else ()
        ):
            record_count, trailing_bytes = 0, len(data)
            for record, record_end in _iter_records(content):
                record_count = record_count + bool(record)
                trailing_bytes = len(content) - record_end
            stats = {
                "inside": in_quotes,
                "records": record_count,
                "last_end": end - trailing_bytes,
            }
            yield pa.RecordBatch.from_pylist(
                [split | {"start": start, "end": end} | stats]
            )


def settle_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Resolve the full, sorted sequence of split reports into record-aligned byte ranges.

    ``before`` is the number of data rows preceding each range.
    """
    row_offset = range_start = 0
    for unquoted, quoted in batched(
        (row for batch in batches for row in batch.to_pylist()), 2
    ):
        location = unquoted["location"]
        start = unquoted["start"]
        end = unquoted["end"]
        if start == 0:
            range_start, has_header = 0, True
        report = quoted if range_start < start else unquoted
        if report["records"]:
            byte_range = {
                "location": location,
                "start": range_start,
                "end": report["last_end"],
            }
            yield pa.RecordBatch.from_pylist(
                [byte_range | {"has_header": has_header, "before": row_offset}]
            )
            row_offset = row_offset + report["records"] - has_header
            has_header = False
        if report["last_end"] > start:
            range_start = report["last_end"]
        if range_start < end == unquoted["size_bytes"]:
            raise ValueError(
                f"{location} ends inside a quoted cell of the record at {range_start}."
            )


def read_ranges(
    batches: Iterator[pa.RecordBatch], header: bytes
) -> Iterator[pa.RecordBatch]:
    """Yield each data ``record`` with its 1-based ``position``, validating and skipping headers."""
    for byte_range in (row for batch in batches for row in batch.to_pylist()):
        with open_file(byte_range["location"]) as file:
            data = file.read_at(
                byte_range["end"] - byte_range["start"], byte_range["start"]
            )
        data = data if byte_range["start"] else data.removeprefix(_BYTE_ORDER_MARK)
        records = (record for record, _ in _iter_records(data) if record)
        if byte_range["has_header"] and next(records) != header:
            raise ValueError(
                f"{byte_range['location']} has another header than the first part."
            )
        for chunk in batched(
            enumerate(records, byte_range["before"] + 1), _RECORDS_PER_BATCH
        ):
            yield pa.record_batch(list(zip(*chunk)), ["position", "record"])


def _iter_records(data: bytes) -> Iterator[tuple[bytes, int]]:
    """Yield each complete record, stripped of its line ending, and its end offset.

    Blank lines yield empty records.
    """
    offset = 0
    while offset < len(data) and (match := _RECORD_PATTERN.match(data, offset)):
        offset = match.end()
        yield match[0].removesuffix(b"\n").removesuffix(b"\r"), offset
