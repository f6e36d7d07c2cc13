"""Multi-member gzip files that tasks write sequentially and read by byte range."""

import re
import uuid
import zlib
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple, Self

from pyarrow import fs as arrow_fs
from pyspark.sql import SparkSession

from vacantia.sources import folders

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_COMPRESSION_LEVEL = 3
MAX_FILE_BYTES = 10**9


class MemberLocation(NamedTuple):
    """A gzip member's file path (relative to the folder) and byte range."""

    file: str
    offset: int
    length: int


@dataclass(frozen=True)
class Folder:
    """A folder on shared storage that tasks access through a PyArrow file system."""

    file_system: arrow_fs.FileSystem
    root: str

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> Self:
        """Resolve ``path`` to a folder the same way Spark does."""
        uri = folders.qualify_path(spark, path)
        if uri.startswith("file:"):
            return cls(arrow_fs.LocalFileSystem(), re.sub("^file:/+", "/", uri))
        return cls(*arrow_fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", uri)))


class MemberWriter:
    """Appends gzip members to new files, each with an optional header member from ``make_header``.

    File names are random, so a retried or speculative task never touches another attempt's files.
    A file is referenced only through the member locations returned by a successful attempt.
    """

    def __init__(
        self,
        folder: Folder,
        name_pattern: str,
        make_header: Callable[[], bytes] | None = None,
    ):
        self._folder = folder
        self._name_pattern = name_pattern
        self._opening = make_header
        self._stream, self._file, self._size = None, "", 0

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info) -> None:
        self._close()

    def add(self, content: bytes) -> MemberLocation:
        """Compress and append one member, and return its location."""
        if self._stream is None or self._size >= MAX_FILE_BYTES:
            self._begin_file()
        length = self._stream.write(
            zlib.compress(content, _COMPRESSION_LEVEL, _GZIP_WBITS)
        )
        self._size += length
        return MemberLocation(self._file, self._size - length, length)

    def _begin_file(self) -> None:
        self._close()
        self._file, self._size = self._name_pattern.format(uuid.uuid4().hex), 0
        path = f"{self._folder.root}/{self._file}"
        file_system = self._folder.file_system
        file_system.create_dir(path.rpartition("/")[0])
        self._stream = file_system.open_output_stream(
            path, compression=None, buffer_size=2**20
        )
        if self._opening:
            self.add(self._opening())

    def _close(self) -> None:
        if self._stream is not None:
            self._stream.close()


class MemberReader:
    """Reads gzip members by location, keeping the most recently used file open."""

    def __init__(self, folder: Folder):
        self._folder = folder
        self._file = None
        self._handle = None

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info) -> None:
        self._close()

    def read(self, location: MemberLocation) -> bytes:
        """Fetch one member with a single range read and decompress it."""
        if location.file != self._file:
            self._close()
            path = f"{self._folder.root}/{location.file}"
            self._file, self._handle = (
                location.file,
                self._folder.file_system.open_input_file(path),
            )
        return zlib.decompress(
            self._handle.read_at(location.length, location.offset), _GZIP_WBITS
        )

    def _close(self) -> None:
        if self._handle is not None:
            self._handle.close()
