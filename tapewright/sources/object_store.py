"""List, read and write a bucket's files inside Spark tasks.

Spark's built-in file sources skip names that start with `_` or `.`, infer the codec from the
extension, and hold the file list on the driver. Here every file in a bucket matters, and the list
of files to read is itself a large table. These functions therefore use Arrow file systems to do I/O
for a DataFrame of files. They are independent of the file format.
"""

import codecs
import sys
from collections.abc import Callable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterator[pa.RecordBatch]
Parser = Callable[[list[bytes]], pa.Array]

ENTRY_SCHEMA = (
    "object_key STRING, n_bytes BIGINT, last_modified TIMESTAMP, is_folder BOOLEAN"
)

# Hadoop URI schemes that have a different name in Arrow.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_ENTRIES_PER_BATCH = 10_000
_BYTES_PER_BATCH = 2 * 2**20
_LINE_SEARCH_BYTES = 64 * 2**10


def list_folders(batches: Batches, location: str) -> Batches:
    """List the immediate children of each folder in the input batches."""
    filesystem, root = _connect(location)
    for batch in batches:
        for folder in batch["object_key"].to_pylist():
            file_infos = filesystem.get_file_info(fs.FileSelector(f"{root}/{folder}"))
            for offset in range(0, len(file_infos), _ENTRIES_PER_BATCH):
                entries = [
                    _entry(info, root)
                    for info in file_infos[offset : offset + _ENTRIES_PER_BATCH]
                ]
                yield pa.RecordBatch.from_pylist(entries, batch.schema)


def read_lines(batches: Batches, location: str, parse: Parser) -> Batches:
    """For each `(object_key, start, stop)`, read the complete lines that start in that byte range.

    Adjacent ranges therefore cover each line exactly once. A byte-order mark at the start of a file
    is stripped. Adds the columns `first_byte` (offset of the first line) and `parsed` (parser output).
    """
    filesystem, root = _connect(location)
    for batch in batches:
        ranges = zip(
            *batch.select(["object_key", "start", "stop"]).to_pydict().values()
        )
        first_bytes, contents, n_bytes = [], [], 0
        for n_read, (key, start, stop) in enumerate(ranges, 1):
            with filesystem.open_input_file(f"{root}/{key}") as file:
                first_byte, content = _read_line_range(file, start, stop)
            first_bytes.append(first_byte)
            contents.append(content)
            n_bytes += len(content)
            if n_bytes >= _BYTES_PER_BATCH or n_read == batch.num_rows:
                yield (
                    batch.slice(n_read - len(contents), len(contents))
                    .append_column("first_byte", pa.array(first_bytes, pa.int64()))
                    .append_column("parsed", parse(contents))
                )
                first_bytes, contents, n_bytes = [], [], 0


def write_files(batches: Batches, location: str) -> Batches:
    """Write each `(object_key, content)` and yield the keys. Retries are idempotent."""
    filesystem, root = _connect(location)
    created_folders = set()
    for batch in batches:
        for key, content in zip(batch["object_key"].to_pylist(), batch["content"]):
            if {"", ".", ".."} & set(key.split("/")):
                raise ValueError(f"Not a path inside the bucket: {key!r}")
            folder = f"{root}/{key}".rpartition("/")[0]
            if folder not in created_folders:
                filesystem.create_dir(folder)
                created_folders.add(folder)
            with filesystem.open_output_stream(
                f"{root}/{key}", compression=None
            ) as file:
                file.write(content.as_buffer())
        yield batch.select(["object_key"])


def _connect(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow file system and a path within it."""
    scheme, _, path = location.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + path.strip("/")
    return fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(path, '/:@')}"
    )


def _entry(info: fs.FileInfo, root: str) -> dict:
    return {
        "object_key": info.path.removeprefix(root).lstrip("/"),
        "n_bytes": info.size,
        "last_modified": info.mtime,
        "is_folder": info.type == fs.FileType.Directory,
    }


def _read_line_range(file: pa.NativeFile, start: int, stop: int) -> tuple[int, bytes]:
    size = file.size()
    stop = min(stop, size)
    first_byte = _find_line_start(file, start, stop) if start else 0
    if first_byte >= stop:
        return first_byte, b""
    content = file.read_at(_find_line_start(file, stop, size) - first_byte, first_byte)
    if first_byte == 0 and content.startswith(codecs.BOM_UTF8):
        return len(codecs.BOM_UTF8), content.removeprefix(codecs.BOM_UTF8)
    return first_byte, content


def _find_line_start(file: pa.NativeFile, position: int, limit: int) -> int:
    """Return the offset of the first line starting at or after `position`, capped at `limit`."""
    for offset in range(position - 1, limit - 1, _LINE_SEARCH_BYTES):
        newline_index = file.read_at(
            min(_LINE_SEARCH_BYTES, limit - 1 - offset), offset
        ).find(b"\n")
        if newline_index >= 0:
            return offset + newline_index + 1
    return limit
