"""Executor-side file listing and reading for cases that Spark's built-in readers do not support.

The built-in readers skip names that start with ``_`` or ``.``, reject names with a colon, need the
full file listing on the driver, and provide no line numbers. This module is pickled by value and
sent to the executors with the task, so it must not import from ``spanledger``.
"""

from __future__ import annotations

import gzip
import io
import re
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from functools import cached_property, partial
from typing import BinaryIO
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyarrow import fs

_CHUNK_BYTES = 1 << 20
_BATCH_BYTES = 4 << 20

_STRING_REST = re.compile(rb'[^"\\]*+(?:\\.[^"\\]*+)*+', re.DOTALL)
_UP_TO_BRACE = re.compile(
    rb'[^"{}]*+(?:"%s"[^"{}]*+)*+' % _STRING_REST.pattern, re.DOTALL
)


class OversizedObjectError(Exception):
    """A JSON object exceeded the maximum row size before its closing brace."""


@dataclass
class Folder:
    """A directory on any Arrow-supported file system, with that file system's ``options``."""

    uri: str
    options: dict = field(repr=False)

    @cached_property
    def _place(self) -> tuple[fs.FileSystem, str]:
        uri = urlsplit(self.uri)
        if uri.scheme == "s3" and self.options:
            return fs.S3FileSystem(**self.options), uri.netloc + unquote(uri.path)
        if uri.scheme == "hdfs":
            return fs.HadoopFileSystem(
                uri.hostname, uri.port or 0, **self.options
            ), unquote(uri.path)
        return fs.FileSystem.from_uri(self.uri)

    def size(self, path: str | None) -> int | None:
        """Return the size in bytes of the file at a relative path, or None if there is no such file."""
        filesystem, root = self._place
        info = None if path is None else filesystem.get_file_info(f"{root}/{path}")
        return info.size if info and info.is_file else None

    def children(self, path: str) -> Iterator[tuple[str, int | None]]:
        """Yield the path and size of each entry in ``path``. Directory paths end with a slash."""
        filesystem, root = self._place
        for info in filesystem.get_file_info(
            fs.FileSelector(f"{root}/{path}".rstrip("/"))
        ):
            is_dir = info.type == fs.FileType.Directory
            yield f"{path}{info.base_name}{'/' * is_dir}", info.size

    def open(self, path: str) -> BinaryIO:
        """Open a file as a binary stream, without decompression."""
        filesystem, root = self._place
        return filesystem.open_input_stream(f"{root}/{path}", None, _CHUNK_BYTES)


def expand_rows(
    expand: Callable[[dict], Iterable[dict]],
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Merge each row with every dict that ``expand`` produces for it, yielding size-bounded batches."""
    rows, batch_bytes = [], 0
    for row in (row for batch in batches for row in batch.to_pylist()):
        for values in expand(row):
            rows.append(row | values)
            batch_bytes += len(values.get("text", "")) + 200
            if batch_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, batch_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def walk(folder: Folder, hand_over_at: float, row: dict) -> Iterator[dict]:
    """Yield the files under a row's ``path``, breadth-first.

    Once at least ``hand_over_at`` directories are queued, yield them instead of descending further.
    """
    pending_dirs = [row["path"]] if row["size"] is None else []
    if not pending_dirs:
        yield {}
    while 0 < len(pending_dirs) < hand_over_at:
        for path, size in folder.children(pending_dirs.pop(0)):
            if path.endswith("/"):
                pending_dirs.append(path)
            else:
                yield {"path": path, "size": size or 0}
    yield from ({"path": path} for path in pending_dirs)


def look_up(folder: Folder, row: dict) -> list[dict]:
    """Return the ``size`` of the file at a row's ``path``."""
    return [{"size": folder.size(row["path"])}]


def whole_text(folder: Folder, row: dict) -> list[dict]:
    """Return the full ``text`` of the small, uncompressed file at a row's ``path``."""
    with folder.open(row["path"]) as file:
        return [{"text": file.read().decode(errors="replace")}]


def plain_lines(folder: Folder, row: dict) -> Iterator[dict]:
    """Yield the ``text`` of each line of the uncompressed file at a row's ``path``."""
    with io.TextIOWrapper(folder.open(row["path"]), "utf-8") as lines:
        yield from ({"text": line} for line in lines)


def split_objects(
    chunks: Iterable[bytes], max_bytes: int
) -> Iterator[tuple[bytes, bool]]:
    """Split concatenated JSON into ``(object, is_complete)`` pairs, ignoring text between objects.

    Scanner state is carried across chunks, so no byte is scanned more than twice.
    """
    depth = 0
    in_string = False
    position = 0
    buffer = []
    buffered_bytes = 0
    for chunk in chunks:
        start = 0
        while position < len(chunk):
            if not depth:
                if (start := chunk.find(b"{", position)) < 0:
                    break
                depth, position = 1, start + 1
            position = (
                (_STRING_REST if in_string else _UP_TO_BRACE)
                .match(chunk, position)
                .end()
            )
            token = chunk[position : position + 1]
            position += len(token) + (token == b"\\")
            in_string ^= token == b'"'
            depth += (token == b"{") - (token == b"}")
            if not depth:
                yield b"".join([*buffer, chunk[start:position]]), True
                buffer, buffered_bytes = [], 0
        position = max(position - len(chunk), 0)
        if depth:
            buffer.append(chunk[start:])
            if (buffered_bytes := buffered_bytes + len(buffer[-1])) > max_bytes:
                raise OversizedObjectError
    if depth:
        yield b"".join(buffer), False


def gzip_objects(folder: Folder, max_object_bytes: int, row: dict) -> Iterator[dict]:
    """Yield numbered JSON objects from the gzip file at a row's ``path``, then any ``problem``."""
    if row["size"] is None:
        yield {"problem": "missing_file"}
        return
    try:
        with folder.open(row["path"]) as file, gzip.open(file) as stream:
            objects = split_objects(
                iter(partial(stream.read, _CHUNK_BYTES), b""), max_object_bytes
            )
            for object_no, (text, is_complete) in enumerate(objects, 1):
                text = text.decode(errors="replace")
                yield {"object_no": object_no, "text": text, "is_complete": is_complete}
    except (gzip.BadGzipFile, EOFError, zlib.error):
        yield {"problem": "corrupt_file"}
    except OversizedObjectError:
        yield {"problem": "oversized_object"}


def snappy_lines(folder: Folder, row: dict) -> Iterator[dict]:
    """Yield numbered lines from the Snappy file at a row's ``path``. A corrupt file fails the task."""
    line_no, buffer = 0, []
    with folder.open(row["path"]) as file:
        for chunk in _read_snappy_chunks(file, row["path"]):
            *terminated_lines, remainder = chunk.split(b"\n")
            for line in terminated_lines:
                line_no += 1
                yield {
                    "line_no": line_no,
                    "text": b"".join([*buffer, line]).decode(errors="replace"),
                }
                buffer = []
            buffer.append(remainder)
    if any(buffer):
        yield {
            "line_no": line_no + 1,
            "text": b"".join(buffer).decode(errors="replace"),
        }


def _read_snappy_chunks(file: BinaryIO, name: str) -> Iterator[bytes]:
    """Yield decompressed chunks from a Snappy file with Hadoop framing.

    Each block holds its uncompressed length, then chunks prefixed with their compressed lengths.
    """

    def read_exact(num_bytes: int, prefix: bytes = b"") -> bytes:
        if (
            not num_bytes
            or len(data := prefix + file.read(num_bytes - len(prefix))) < num_bytes
        ):
            raise OSError(f"{name} is damaged or cut short")
        return data

    while header := file.read(4):
        remaining_bytes = int.from_bytes(read_exact(4, header))
        while remaining_bytes > 0:
            compressed = read_exact(int.from_bytes(read_exact(4)))
            varint = re.match(rb"[\x80-\xff]{0,4}.", compressed, re.DOTALL)[0]
            size = sum((byte & 0x7F) << 7 * i for i, byte in enumerate(varint))
            yield pa.decompress(compressed, size, "snappy", asbytes=True)
            remaining_bytes -= size
