"""Executor-side tasks that list, read and move files.

Spark's file sources skip empty files and names that start with ``_`` or ``.``, and don't number
lines. A landing zone has to account for every file and line, so these tasks use Arrow's file
systems instead. The module imports nothing from tillmart and is pickled by value with its tasks.
"""

import codecs
import hashlib
import io
import os
from collections.abc import Iterable, Iterator
from itertools import islice

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs

FILE_ENTRY_SCHEMA = "file_path string, size_bytes bigint, modified_at timestamp_ntz"
LINE_COUNT_SCHEMA = "file_path string, start bigint, line_count bigint"
RAW_LINE_SCHEMA = "file_path string, line_no bigint, line_text binary"
CHECKSUM_SCHEMA = "file_path string, size_bytes bigint, sha256 string"

Batches = Iterable[pa.RecordBatch]


def _rows(batches: Batches) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()


def _iter_entries(file_system: fs.FileSystem, folder: str) -> Iterator[fs.FileInfo]:
    """Yield folder entries, lazily if local. For other stores, Arrow only returns full listings."""
    if isinstance(file_system, fs.LocalFileSystem):
        with os.scandir(folder) as entries:
            yield from (file_system.get_file_info(entry.path) for entry in entries)
    else:
        yield from file_system.get_file_info(fs.FileSelector(folder))


def _modified_at(entries: list[fs.FileInfo]) -> pa.Array:
    return pa.array(
        [e.mtime_ns and e.mtime_ns // 1000 for e in entries], pa.timestamp("us")
    )


def list_folders(root_uri: str, folders: Batches, page_rows: int = 10_000) -> Batches:
    """List each folder's direct children, relative to the root. Subfolders end in a slash."""
    file_system, root = fs.FileSystem.from_uri(root_uri)
    for folder in _rows(folders):
        parent = folder["file_path"]
        entries = _iter_entries(file_system, f"{root}/{parent}")
        entries = (entry for entry in entries if entry.type != fs.FileType.NotFound)
        while page := list(islice(entries, page_rows)):
            names = [entry.base_name + ("" if entry.is_file else "/") for entry in page]
            yield pa.record_batch(
                {
                    "file_path": pa.array(
                        [parent + name for name in names], pa.string()
                    ),
                    "size_bytes": pa.array(
                        [entry.size or 0 for entry in page], pa.int64()
                    ),
                    "modified_at": _modified_at(page),
                }
            )


def move_files(root_uri: str, moves: Batches, target_uri: str) -> Batches:
    """Rename each remaining source file to its ``target``. Yield files missing from both paths."""
    file_system, root = fs.FileSystem.from_uri(root_uri)
    target_file_system, target_root = fs.FileSystem.from_uri(target_uri)
    if not file_system.equals(target_file_system):
        raise ValueError(f"files can't be renamed from {root_uri} to {target_uri}")
    for move in _rows(moves):
        paths = [f"{root}/{move['file_path']}", f"{target_root}/{move['target']}"]
        source, target = file_system.get_file_info(paths)
        should_move = source.is_file
        if should_move and "modified_at" in move:
            source_metadata = source.size, _modified_at([source])[0].as_py()
            should_move = source_metadata == (move["size_bytes"], move["modified_at"])
        if should_move:
            # Object stores rename by copying, so an interrupted move can leave an identical target.
            if (
                target.is_file
                and len({_sha256(file_system, path) for path in paths}) > 1
            ):
                raise FileExistsError(target.path)
            file_system.create_dir(target.path.rpartition("/")[0])
            file_system.move(*paths)
        elif not target.is_file:
            yield pa.record_batch({"file_path": [move["file_path"]]})


def _sha256(file_system: fs.FileSystem, path: str) -> str:
    digest = hashlib.sha256()
    with file_system.open_input_stream(path, compression=None) as file:
        while chunk := file.read(2**20):
            digest.update(chunk)
    return digest.hexdigest()


def checksums(root_uri: str, files: Batches) -> Batches:
    """Yield the size and SHA-256 of each file."""
    file_system, root = fs.FileSystem.from_uri(root_uri)
    for batch in files:
        entries = file_system.get_file_info(
            [f"{root}/{p}" for p in batch["file_path"].to_pylist()]
        )
        digests = [
            _sha256(file_system, file.path) if file.is_file else None
            for file in entries
        ]
        yield pa.record_batch(
            {
                "file_path": batch["file_path"],
                "size_bytes": pa.array([file.size for file in entries], pa.int64()),
                "sha256": pa.array(digests, pa.string()),
            }
        )


def _read_ranges(root_uri: str, ranges: Batches) -> Iterator[tuple[dict, bytes]]:
    """Yield each byte range with the complete, LF-terminated lines that start in it."""
    file_system, root = fs.FileSystem.from_uri(root_uri)
    for split in _rows(ranges):
        with io.BufferedReader(
            file_system.open_input_file(f"{root}/{split['file_path']}")
        ) as file:
            if split["start"]:
                file.seek(split["start"] - 1)
                file.readline()
            content = file.read(max(split["stop"] - file.tell(), 0))
            if content and not content.endswith(b"\n"):
                content += file.readline().removesuffix(b"\n") + b"\n"
        yield split, content


def count_lines(root_uri: str, ranges: Batches) -> Batches:
    """Count the lines that start in each byte range."""
    for split, content in _read_ranges(root_uri, ranges):
        yield pa.record_batch(
            {
                "file_path": [split["file_path"]],
                "start": [split["start"]],
                "line_count": [content.count(b"\n")],
            }
        )


def read_lines(
    root_uri: str, ranges: Batches, skip_bom: bool, batch_rows: int = 65_536
) -> Batches:
    """Yield the lines that start in each byte range, numbered from ``lines_before + 1``."""
    for split, content in _read_ranges(root_uri, ranges):
        if skip_bom and not split["start"]:
            content = content.removeprefix(codecs.BOM_UTF8)
        text = pa.array([content.replace(b"\r\n", b"\n")], pa.binary())
        lines = pc.split_pattern(text, "\n").flatten()[:-1]
        for offset in range(0, len(lines), batch_rows):
            batch = lines[offset : offset + batch_rows]
            first_line = split["lines_before"] + offset + 1
            yield pa.record_batch(
                {
                    "file_path": pa.repeat(split["file_path"], len(batch)),
                    "line_no": pa.array(
                        range(first_line, first_line + len(batch)), pa.int64()
                    ),
                    "line_text": batch,
                }
            )
