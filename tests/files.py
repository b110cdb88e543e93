"""Helpers for writing test input files."""

import csv
import io
from pathlib import Path

from tonearm.schemas import DELIVERY_COLUMNS


def write_files(root: Path, contents: dict[str, str | bytes]) -> str:
    for name, content in contents.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(root)


def build_delivery_csv(records: list[dict], line_terminator: str = "\n") -> str:
    """Build a track CSV with an unnamed id column, then the other columns sorted by name."""
    columns = sorted(DELIVERY_COLUMNS)
    buffer = io.StringIO()
    data_rows = (
        [record.get(column) for column in ("id", *columns)] for record in records
    )
    csv.writer(buffer, lineterminator=line_terminator).writerows(
        [["", *columns], *data_rows]
    )
    return buffer.getvalue()
