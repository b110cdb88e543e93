"""Executor-side file operations that Spark doesn't provide: listing, range reads and moves."""

import sys
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSelector, FileSystem
from pyspark import cloudpickle

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maps Hadoop URI schemes to their Arrow equivalents, where they differ.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_FILE_ENTRY_SCHEMA = pa.schema({"location": pa.string(), "size_bytes": pa.int64()})
_BATCH_BYTES = 8 * 1024**2
_LOOK_AHEAD_BYTES = 16 * 1024


def resolve_path(path: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified, unescaped Hadoop path to an Arrow file system and path."""
    scheme, _, raw_path = path.partition(":")
    return FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(raw_path, '/:@')}"
    )


def open_file(path: str) -> pa.NativeFile:
    file_system, fs_path = resolve_path(path)
    return file_system.open_input_file(fs_path)


def list_folders(
    batches: Iterator[pa.RecordBatch], recursive: bool
) -> Iterator[pa.RecordBatch]:
    """Expand each folder (a row with null ``size_bytes``) into its entries; pass files through."""
    for batch in batches:
        yield batch.filter(batch["size_bytes"].is_valid()).cast(_FILE_ENTRY_SCHEMA)
        for folder in (
            batch["location"].filter(batch["size_bytes"].is_null()).to_pylist()
        ):
            file_system, fs_path = resolve_path(folder)
            selector = FileSelector(fs_path, allow_not_found=True, recursive=recursive)
            path_info = file_system.get_file_info(fs_path)
            file_infos = (
                [path_info]
                if path_info.is_file
                else file_system.get_file_info(selector)
            )
            entries = [entry for entry in file_infos if entry.is_file or not recursive]
            locations = [folder + entry.path.removeprefix(fs_path) for entry in entries]
            yield pa.record_batch(
                [locations, [entry.size for entry in entries]],
                schema=_FILE_ENTRY_SCHEMA,
            )


def read_file_heads(
    batches: Iterator[pa.Array], max_bytes: int | None
) -> Iterator[pa.Array]:
    """Yield the first ``max_bytes`` of each file (all bytes if None) in size-limited batches."""
    for locations in batches:
        contents, buffered_bytes = [], 0
        for location in locations.to_pylist():
            if buffered_bytes > _BATCH_BYTES:
                yield pa.array(contents, pa.binary())
                contents, buffered_bytes = [], 0
            with open_file(location) as file:
                contents.append(file.read(max_bytes))
            buffered_bytes += len(contents[-1])
        yield pa.array(contents, pa.binary())


def read_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read the raw ``lines`` that begin in the byte range ``[start, end)`` of each ``location``."""
    for batch in batches:
        for row_index, split in enumerate(
            batch.select(["location", "start", "end"]).to_pylist()
        ):
            with open_file(split["location"]) as file:
                start, end = (
                    find_next_line_offset(file, split[bound])
                    for bound in ("start", "end")
                )
                data = file.read_at(end - start, start) if start < end else None
            if data:
                lines = pc.split_pattern(pa.array([data.removesuffix(b"\n")]), b"\n")
                yield batch.slice(row_index, 1).append_column("lines", lines)


def move_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Move each ``location`` to its ``target``, skipping files moved by an earlier task attempt."""
    for batch in batches:
        for location, target in zip(
            batch["location"].to_pylist(), batch["target"].to_pylist()
        ):
            (file_system, source), (_, destination) = resolve_path(
                location
            ), resolve_path(target)
            file_infos = file_system.get_file_info([source, destination])
            source_exists, destination_exists = (entry.is_file for entry in file_infos)
            if source_exists == destination_exists:
                raise OSError(f"Could not move {location} to {target}.")
            if source_exists:
                file_system.create_dir(destination.rpartition("/")[0])
                file_system.move(source, destination)
        yield batch.select(["target"])


def find_next_line_offset(file: pa.NativeFile, offset: int) -> int:
    """Return the first line start at or after ``offset``, or the file size if there is none."""
    while 0 < offset < file.size():
        chunk = file.read_at(_LOOK_AHEAD_BYTES, offset - 1)
        if b"\n" in chunk:
            return offset + chunk.index(b"\n")
        offset += len(chunk)
    return min(offset, file.size())
