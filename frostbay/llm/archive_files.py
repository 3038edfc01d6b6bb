"""Multi-member gzip files that tasks write to shared storage and read by byte range."""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from frostbay.sources.files import Location

_GZIP = 31


class GzipMemberWriter:
    """Appends separately compressed members to a file. `name` is set once the file is complete."""

    def __init__(self, stream: pa.NativeFile) -> None:
        self._stream = stream
        self.checksum = hashlib.sha256()
        self.size = 0
        self.name: str | None = None

    def append(self, content: bytes) -> tuple[int, int]:
        """Write a gzip member and return its offset and length."""
        member = zlib.compress(content, wbits=_GZIP)
        self._stream.write(member)
        self.checksum.update(member)
        self.size += len(member)
        return self.size - len(member), len(member)


@dataclass(frozen=True)
class SharedFolder:
    """A directory accessible to both Spark and PyArrow: a shared mount, HDFS, S3 or GCS."""

    uri: str

    @classmethod
    def of(cls, spark: SparkSession, path: str) -> SharedFolder:
        """Resolve `path` as the Spark session would, so every task uses the same location."""
        return cls(Location.of(spark, path).uri)

    @contextmanager
    def create(self, suffix: str) -> Iterator[GzipMemberWriter]:
        """Write a content-addressed file, renaming it to its checksum on completion.

        A retried task therefore either replaces its file with an identical one or writes a new
        one, and never modifies bytes that an index references.
        """
        fs, dir_path = self.resolve()
        fs.create_dir(dir_path)
        temp_path = f"{dir_path}/_{uuid.uuid4().hex}.open"
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as stream:
            writer = GzipMemberWriter(stream)
            yield writer
        writer.name = writer.checksum.hexdigest()[:32] + suffix
        fs.move(temp_path, f"{dir_path}/{writer.name}")

    def open(self, name: str) -> pa.NativeFile:
        """Open a file for random access with `read_gzip_member`."""
        fs, dir_path = self.resolve()
        return fs.open_input_file(f"{dir_path}/{name}")

    def resolve(self) -> tuple[FileSystem, str]:
        """Return the PyArrow file system and this directory's path within it."""
        return FileSystem.from_uri(
            self.uri.removeprefix("file:").replace("s3a://", "s3://", 1)
        )


def read_gzip_member(file: pa.NativeFile, offset: int, length: int) -> bytes:
    """Fetch one gzip member with a single range read and decompress it."""
    return zlib.decompress(file.read_at(length, offset), wbits=_GZIP)
